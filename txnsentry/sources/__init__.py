"""Scans, sinks and decoders for the bank's source data and logs."""
