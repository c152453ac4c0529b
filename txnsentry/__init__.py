"""Transaction-risk analytics on Spark.

Bronze, silver and gold layers over a bank's customer, account, merchant and
transaction tables; an account graph held as DataFrames with its pattern
queries; pattern detectors; data-quality checks; assistant-log decoding; and
Structured Streaming ingestion of the live transaction feed.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
