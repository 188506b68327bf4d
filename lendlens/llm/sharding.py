"""Stable assignment of documents to shards with jump consistent hashing.

A document's shard follows from its key and the number of shards alone, so no
table of shards has to be kept. When shards are appended, only the documents
that now belong to a new shard move; all others stay where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.llm.tables import documents

SHARDS = 16
#: Documents numbered by one task when slots are given out.
ROWS_PER_TASK = 50_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key by jump consistent hashing (Lamping and Veach, 2014)."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    target = np.zeros(len(state), dtype=np.int64)
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key, shards: int):
    """Column with the shard of a key column of any type; a null key is a key like any other."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of each document, and its shard once one more is appended.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text
    plus 1; a null text has none), ``text_crc32``, ``law`` ("key"), ``shard``,
    ``slot`` and ``grown_shard``. Slots run from 0 without gaps in each shard.
    Rows that repeat an id share its shard and get slots of their own; a null
    id hashes like a value. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    groups = max(16, -(-docs.count() // (ROWS_PER_TASK * shards)))
    group = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(groups))
    placed = rows.withColumns({"shard": shard_of(F.col("doc_id"), shards), "slot_group": group})

    # Each (shard, group) is numbered on its own; earlier groups' counts shift it.
    ids = docs.select(F.col(id_col).alias("doc_id"))
    counts = (
        ids.select(shard_of(F.col("doc_id"), shards).alias("shard"), group.alias("slot_group"))
        .groupBy("shard", "slot_group")
        .count()
    )
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "slot_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    within = Window.partitionBy("shard", "slot_group").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(starts, ["shard", "slot_group"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("place") - 1).alias("slot"),
            shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id") -> None:
    """Write all columns of the documents to one folder per shard (``shard=<n>``) under ``path``."""
    if "shard" in {c.lower() for c in docs.columns}:
        raise ValueError("the documents already have a column named shard; rename it first")
    docs.withColumn("shard", shard_of(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents placed in 16 shards by their id."""
    return shard_documents(documents(spark, tables_dir))
