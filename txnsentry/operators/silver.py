"""Silver layer: deduplicated, validated and enriched source tables.

Rule order matters and is kept exactly: customers are deduplicated on the raw
email before validation, so a rejected newest row removes its customer;
transactions are deduplicated before the amount filter, so a bad copy can
evict a good one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsentry.functions.cleaning import (ACCOUNT_STATUSES, MERCHANT_TIERS, amount_bucket, clamp,
                                          is_international, spread_null_key, upper_trimmed, valid_email)
from txnsentry.operators.cleaning import (keep_enum, normalize, positive_amount, project, repair_status,
                                          require_not_null, time_parts)
from txnsentry.operators.dedup import drop_lineage, keep_first, keep_first_by_id, keep_first_of_repeated, largest_first, newest_first
from txnsentry.session import materialize

CUSTOMER_REQUIRED = ("name", "email", "country")
RISK_SCORE_RANGE = (0.0, 100.0)

# Columns compared, in this order, to pick the surviving copy of a re-sent
# transaction after its time and amount.
TXN_TIEBREAK = ("from_account_id", "to_account_id", "merchant_id", "currency", "channel", "txn_type",
                "is_flagged", "flag_reason")


def dedup_customers(customer: DataFrame) -> DataFrame:
    """Newest ``created_at`` per raw email (case and spaces matter, NULL times last)."""
    return keep_first_by_id(customer, ["email"], newest_first("created_at"), "customer_id")


def silver_customer(customer: DataFrame) -> DataFrame:
    df = dedup_customers(drop_lineage(customer)).filter(valid_email("email"))
    df = require_not_null(normalize(df, upper=["country"]), CUSTOMER_REQUIRED)
    return df.withColumn("risk_score", clamp("risk_score", *RISK_SCORE_RANGE))


def normalize_merchants(merchant: DataFrame) -> DataFrame:
    return normalize(drop_lineage(merchant), upper=["country"], lower=["category", "risk_tier"])


def silver_merchant(merchant: DataFrame) -> DataFrame:
    df = keep_enum(normalize_merchants(merchant), "risk_tier", MERCHANT_TIERS)
    return keep_first_by_id(df, ["name", "country"], newest_first("created_at"), "merchant_id")


def normalize_accounts(account: DataFrame) -> DataFrame:
    return normalize(drop_lineage(account), lower=["status"])


def silver_account(account: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid status, closed-without-date repaired to active, owner name and country attached."""
    df = repair_status(keep_enum(normalize_accounts(account), "status", ACCOUNT_STATUSES))
    owners = project(customers, {"customer_id": "customer_id", "customer_name": "name",
                                 "customer_country": "country"})
    return df.join(owners, "customer_id", "inner").select(*df.columns, "customer_name", "customer_country")


def dedup_transactions(txn: DataFrame, copies: str | None = None) -> DataFrame:
    """One row per ``txn_id``: the latest copy, then the largest amount, then the other columns."""
    return keep_first_of_repeated(txn, "txn_id", newest_first("txn_timestamp") + largest_first("amount"),
                                  tiebreak=list(TXN_TIEBREAK), copies=copies)


def enrich_transactions(base: DataFrame, accounts: DataFrame, merchants: DataFrame,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Sender (inner), receiver and merchant (left) attributes plus derived time, country and size columns.

    ``keep`` names extra columns of ``base`` to carry through after the
    transaction columns.
    """
    source_cols = [c for c in base.columns if c not in keep]
    senders = accounts.select(F.col("account_id").alias("from_account_id"),
                              F.col("customer_id").alias("from_customer_id"),
                              F.col("customer_name").alias("from_customer_name"),
                              F.col("customer_country").alias("from_country"),
                              F.col("account_type").alias("from_account_type"))
    receivers = accounts.select(F.col("account_id").alias("__to_key"), F.col("customer_country").alias("to_country")).dropDuplicates(["__to_key"])
    payees = merchants.select(F.col("merchant_id").alias("__m_key"), F.col("name").alias("merchant_name"),
                              F.col("category").alias("merchant_category"),
                              F.col("country").alias("merchant_country"),
                              F.col("risk_tier").alias("merchant_risk_tier")).dropDuplicates(["__m_key"])

    # Receivers and merchants are told to be unique, so that Spark leaves out a lookup whose columns nobody reads.
    # Payments have no receiver, so they are not shuffled to look one up.  Transfers
    # have no merchant: those NULL keys are spread, so that the left join does not pile
    # them into one partition.  Senders add the most text, so they come last and few
    # shuffles carry it.
    known = F.col("to_account_id").isNotNull()
    received = base.where(known).join(receivers, F.col("to_account_id") == F.col("__to_key"), "left").drop("__to_key")
    df = (received.unionByName(base.where(~known).withColumn("to_country", F.lit(None).cast("string")))
          .withColumn("__m_key", spread_null_key("merchant_id", "txn_id"))
          .join(payees, "__m_key", "left").drop("__m_key")
          .join(senders, "from_account_id", "inner"))

    return time_parts(df).select(
        *source_cols, *keep,
        "from_customer_id", "from_customer_name", "from_country", "from_account_type", "to_country",
        "merchant_name", "merchant_category", "merchant_country", "merchant_risk_tier",
        "hour_of_day", "day_of_week", "txn_date",
        is_international("from_country", "merchant_country", "to_country").alias("is_international"),
        amount_bucket("amount").alias("amount_bucket"),
    )


def silver_transaction(txn: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    base = positive_amount(dedup_transactions(drop_lineage(txn)))
    return enrich_transactions(base, accounts, merchants)


@dataclass(frozen=True)
class Silver:
    customer: DataFrame
    merchant: DataFrame
    account: DataFrame
    transaction: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"silver_customer": self.customer, "silver_merchant": self.merchant,
                "silver_account": self.account, "silver_transaction": self.transaction}


def build_silver_tables(customer: DataFrame, merchant: DataFrame, account: DataFrame,
                        txn: DataFrame) -> Silver:
    """The four silver tables; later tables use the silver versions of earlier ones."""
    sc = silver_customer(customer)
    sm = silver_merchant(merchant)
    sa = silver_account(account, sc)
    st = silver_transaction(txn, sa, sm)
    return Silver(sc, sm, sa, st)


def numbered_copies(df: DataFrame, copies: str, name: str, part: int = 10_000) -> DataFrame:
    """Every row as often as its ``copies`` says, numbered from 1; two steps keep the generated arrays short."""
    start = F.explode(F.sequence(F.lit(0), F.col(copies) - 1, F.lit(part)))
    return df.withColumn("__start", start).withColumn(
        name, F.explode(F.sequence(F.col("__start") + 1, F.least(F.col("__start") + part, F.col(copies))))).drop("__start")


def silver_rejects(customer: DataFrame, merchant: DataFrame, account: DataFrame, txn: DataFrame) -> DataFrame:
    """Every source row the silver rules remove, with the first rule that removed it.

    Repeated source rows give repeated reject rows; the surviving copy is
    recognised by the same choice the silver tables make.  Customers and
    merchants are stored with a row id that tells copies apart; transactions
    are read once and only their copies counted.
    """
    def tagged(df: DataFrame) -> DataFrame:
        return materialize(drop_lineage(df).withColumn("__row", F.monotonically_increasing_id()))

    # Customers: superseded, invalid_email, missing_field.
    c = tagged(customer)
    c_best = keep_first(c, ["email"], newest_first("created_at"), tiebreak=["customer_id", "__row"])
    c_kept = c_best.select("__row", F.lit(True).alias("__kept"))
    c_all = c.join(c_kept, "__row", "left")
    c_reason = (F.when(F.col("__kept").isNull(), "superseded")
                .when(~F.coalesce(F.col("email").rlike(r"^[^@]+@[^@]+\.[^@]+$"), F.lit(False)), "invalid_email")
                .when(F.col("name").isNull() | F.col("email").isNull() | upper_trimmed("country").isNull(),
                      "missing_field"))
    c_rej = c_all.select(F.lit("dim_customer").alias("source_table"), F.col("customer_id").alias("record_id"),
                         c_reason.alias("reason"))

    # Merchants: invalid_tier, superseded.
    m = tagged(merchant)
    m_norm = normalize_merchants(m)
    m_valid = m_norm.filter(F.col("risk_tier").isin(*MERCHANT_TIERS))
    m_best = keep_first(m_valid, ["name", "country"], newest_first("created_at"),
                        tiebreak=["merchant_id", "__row"]).select("__row", F.lit(True).alias("__kept"))
    m_all = m_norm.join(m_best, "__row", "left")
    m_reason = (F.when(~F.coalesce(F.col("risk_tier").isin(*MERCHANT_TIERS), F.lit(False)), "invalid_tier")
                .when(F.col("__kept").isNull(), "superseded"))
    m_rej = m_all.select(F.lit("dim_merchant").alias("source_table"), F.col("merchant_id").alias("record_id"),
                         m_reason.alias("reason"))

    # Accounts: invalid_status, unknown_customer.
    sc = silver_customer(customer).select("customer_id", F.lit(True).alias("__owner"))
    a = normalize_accounts(account)
    a_all = a.join(sc, "customer_id", "left")
    a_reason = (F.when(~F.coalesce(F.col("status").isin(*ACCOUNT_STATUSES), F.lit(False)), "invalid_status")
                .when(F.col("__owner").isNull(), "unknown_customer"))
    a_rej = a_all.select(F.lit("dim_account").alias("source_table"), F.col("account_id").alias("record_id"),
                         a_reason.alias("reason"))

    # Transactions: duplicate_id, non_positive_amount, unknown_sender.
    t = dedup_transactions(drop_lineage(txn), copies="__copies")
    sa = silver_account(account, silver_customer(customer)).select(
        F.col("account_id").alias("from_account_id"), F.lit(True).alias("__sender"))
    t_all = numbered_copies(t.join(sa, "from_account_id", "left"), "__copies", "__copy")
    t_reason = (F.when(F.col("__copy") > 1, "duplicate_id")
                .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "non_positive_amount")
                .when(F.col("__sender").isNull(), "unknown_sender"))
    t_rej = t_all.select(F.lit("fact_transaction").alias("source_table"), F.col("txn_id").alias("record_id"),
                         t_reason.alias("reason"))

    return (c_rej.unionByName(m_rej).unionByName(a_rej).unionByName(t_rej)
            .filter(F.col("reason").isNotNull()))
