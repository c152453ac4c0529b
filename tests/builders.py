"""Small hand-built source tables for edge-case tests.

All names, emails, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from txnsentry.sources.schemas import DIM_ACCOUNT, DIM_CUSTOMER, DIM_MERCHANT, FACT_TRANSACTION

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def ts(day: int = 1, hour: int = 0, minute: int = 0, second: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute, second, tzinfo=UTC)


def customer(cid: str, email: str | None = None, name: str | None = "Ann", country: str | None = "GBR",
             score=Decimal("10.00"), created=T0, phone: str | None = None) -> tuple:
    return (cid, name, email if email is not None else f"{cid}@mail.example", phone, country, score, created, created)


def merchant(mid: str, name: str | None = None, category="groceries", country="GBR", tier="low", created=T0) -> tuple:
    return (mid, name or f"shop {mid}", category, country, None, tier, created)


def account(aid: str, cid: str, status="active", closed=None, opened=T0, kind="current") -> tuple:
    return (aid, cid, kind, "GBP", Decimal("100.00"), status, opened, closed)


def txn(tid: str, src: str, amount, when: dt.datetime, to: str | None = None, merchant_id: str | None = None,
        flagged: bool = False, reason: str | None = None) -> tuple:
    kind = "transfer" if to else ("payment" if merchant_id else "withdrawal")
    return (tid, src, to, merchant_id, Decimal(str(amount)) if amount is not None else None, "GBP", when, "online",
            kind, flagged, reason)


def frames(spark, customers=(), merchants=(), accounts=(), txns=()):
    return (spark.createDataFrame(list(customers), DIM_CUSTOMER),
            spark.createDataFrame(list(merchants), DIM_MERCHANT),
            spark.createDataFrame(list(accounts), DIM_ACCOUNT),
            spark.createDataFrame(list(txns), FACT_TRANSACTION))


def edges(spark, pairs, amount: float = 10.0, count: int = 1):
    """A transfer edge table from (src, dst) pairs."""
    rows = [(s, d, count, float(amount), float(amount), float(amount), float(amount), T0, T0, 0) for s, d in pairs]
    return spark.createDataFrame(rows, "from_account_id string, to_account_id string, txn_count bigint, "
                                       "total_amount double, avg_amount double, min_amount double, "
                                       "max_amount double, first_txn timestamp, last_txn timestamp, "
                                       "has_flagged_txn int")


def accounts_of(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "account_id string")
