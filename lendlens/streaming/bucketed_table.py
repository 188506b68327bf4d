"""A stored table that a stream keeps current.

Rows lie in hash buckets of their key. A micro-batch rewrites only the buckets
that it touches, and one small file names where each bucket's rows are now.
Replacing that file adds the batch's changes and its number in one step: a batch
that stops earlier changes nothing, and one that stops later is recognised by
its number when it is repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlens.sources.atomic_file import read_state, remove, replace_state


class BucketedTable:
    """A table with the given columns under ``path``.

    Every bucket is rewritten by one task: take as many buckets as keep one
    within a task's memory. Their number is fixed when the table is first written.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, buckets: int = 64):
        self._spark, self._path, self._key, self._schema, self._buckets = spark, path, key, schema, buckets
        self._own: set[str] = set()
        self._replaced: list[str] = []

    def _state(self) -> dict:
        return read_state(self._spark, f"{self._path}/_STATE") or {"number": -2, "buckets": self._buckets, "parts": {}}

    def _rows(self, parts: dict[str, str]) -> DataFrame:
        """The rows of some buckets, given the part that holds each."""
        schema = T.StructType([*self._schema.fields, T.StructField("part", T.StringType()), T.StructField("bucket", T.IntegerType())])
        if not parts:
            return self._spark.createDataFrame([], self._schema)
        held: dict[str, list[int]] = {}
        for bucket, part in parts.items():
            held.setdefault(part, []).append(int(bucket))
        rows = self._spark.read.schema(schema).option("basePath", self._path).parquet(*[f"{self._path}/part={p}" for p in held])
        wanted = reduce(or_, [(F.col("part") == p) & F.col("bucket").isin(b) for p, b in held.items()])
        return rows.where(wanted).select(*self._schema.fieldNames())

    def read(self) -> DataFrame:
        """The table as the last finished batch left it."""
        return self._rows(self._state()["parts"])

    def change(self, changes: DataFrame, number: int, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Apply a batch: ``merged`` gives the new rows of the touched buckets from their present rows and the changes.

        Numbers rise from batch to batch, from -1 for what the table starts with.
        """
        state = self._state()
        if number <= state["number"]:
            if number >= 0:  # a stream saves its own state for a batch only when the batch is read
                changes.write.format("noop").mode("overwrite").save()
            return
        bucket = F.pmod(F.xxhash64(self._key), F.lit(state["buckets"])).cast("int")
        changes = changes.persist()
        touched = [str(r.bucket) for r in changes.select(bucket.alias("bucket")).distinct().collect()]
        before = {b: state["parts"][b] for b in touched if b in state["parts"]}
        part = f"p{uuid.uuid4().hex}"
        rows = merged(self._rows(before), changes).select(*self._schema.fieldNames(), bucket.alias("bucket"))
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{self._path}/part={part}")
        changes.unpersist()
        state["parts"].update(dict.fromkeys(touched, part))
        replace_state(self._spark, f"{self._path}/_STATE", state | {"number": number})
        self._forget([f"{self._path}/part={p}/bucket={b}" for b, p in before.items() if p in self._own])
        self._own.add(part)

    def _forget(self, replaced: list[str]) -> None:
        """Remove what this object wrote itself and the batch before replaced; readers had that long to finish."""
        for folder in self._replaced:
            remove(self._spark, folder)
        self._replaced = replaced
