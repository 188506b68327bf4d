"""A store of all token ids of a corpus, in document order, in a compact format.

The store is a Parquet table of segments. Each holds whole documents: their ids
and lengths, and their tokens as patched frame-of-reference blocks (see
``packed_ids``). Spark writes and commits the files, so a lost executor leaves
no partial ones, and any store that Spark can write to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.llm import packed_ids
from lendlens.llm.batches import by_text_size
from lendlens.llm.tables import documents
from lendlens.llm.tokens import TokenEncoder, default_tokenizer_file
from lendlens.session import new_work_dir

END_ID = 0
SEGMENT = "part int, segment int, doc_ids array<long>, lengths array<long>, n_tokens long, tokens binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of all documents, in ascending id order, to a new folder.

    Each document ends with ``end_id``; a null text is an empty one. Documents
    without an id come first, and those that share an id follow each other in
    the order of their texts.
    """
    tokenizer_file = tokenizer_file or default_tokenizer_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(by_text_size(batches)):
            ids, ends = encoder.encode(batch.column(1))
            ids = np.insert(ids, ends[1:], end_id)
            lengths = np.diff(ends) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.ListArray.from_arrays([0, len(batch)], batch.column(0).cast(pa.int64())),
                    pa.ListArray.from_arrays([0, len(batch)], pa.array(lengths)),
                    pa.array([len(ids)], pa.int64()),
                    pa.array([packed_ids.encode(ids)], pa.binary()),
                ],
                names=["part", "segment", "doc_ids", "lengths", "n_tokens", "tokens"],
            )

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENT).write.parquet(path)


def segment_starts(store: DataFrame) -> DataFrame:
    """Rows (part, segment, first_token): how many ids the store holds before each segment.

    Parts are added up first, so no task sorts the segments of all parts.
    """
    sizes = store.select("part", "segment", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("shift", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("shift")).alias("first_token")
    )


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) decoded from the files of a store."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lengths = batch.column(3)[row].values.to_numpy()
                ends = np.cumsum(lengths)
                data = memoryview(packed_ids.decode(batch.column(4)[row].as_py()).astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                size = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(size, batch.column(0)[row].as_py(), np.int32)),
                        pa.array(np.full(size, batch.column(1)[row].as_py(), np.int32)),
                        batch.column(2)[row].values,
                        pa.array(ends - lengths),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "segment", "doc_id", "shift", "n_tokens", "ids_crc32"],
                )

    store = spark.read.schema(SEGMENT).parquet(path)
    rows = store.select("part", "segment", "doc_ids", "lengths", "tokens").mapInArrow(
        decode, "part int, segment int, doc_id long, shift long, n_tokens long, ids_crc32 long"
    )
    return rows.join(segment_starts(store), ["part", "segment"]).select(
        "doc_id", (F.col("first_token") + F.col("shift")).alias("start"), "n_tokens", "ids_crc32"
    )


def run_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token store of all documents, then list each document's place in it from the files."""
    path = new_work_dir(spark, "token-store")
    write_token_store(documents(spark, tables_dir), path)
    return stored_documents(spark, path)
