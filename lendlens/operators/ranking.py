"""Top-1 per key and positional helpers.

``first_per_key`` is written as ``row_number() ... = 1`` so that Catalyst
plans a ``WindowGroupLimit`` on both sides of the shuffle: each map task keeps
only its best row per key before anything is exchanged, which also keeps a
hot key from flooding one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per distinct ``keys`` value: the first in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_repayment_order() -> list[Column]:
    """Newest repayment first: null dates count as the latest."""
    return [
        F.col("date_paid").desc_nulls_first(),
        F.col("payment_id").desc_nulls_last(),
        F.col("amount_paid").desc_nulls_last(),
    ]


def latest_schedule_order() -> list[Column]:
    """Last instalment first: null dates count as the latest."""
    return [
        F.col("expected_payment_date").desc_nulls_first(),
        F.col("schedule_id").desc_nulls_last(),
        F.col("expected_payment_amount").desc_nulls_last(),
    ]
