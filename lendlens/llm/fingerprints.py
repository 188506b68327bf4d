"""Document fingerprints from content-defined chunks.

A rolling gear hash over the UTF-8 bytes sets chunk boundaries, so text that
moves keeps its chunks. Boundaries are normalised: rarer before the usual chunk
size, likelier after it. A fingerprint is the set of a text's chunk digests,
each with its chunk's length; how much of one text another holds is the share
of chunk length that both have.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.batches import by_text_size
from lendlens.llm.tables import documents

#: Least, usual and greatest chunk length in bytes.
LEAST, USUAL, MOST = 12, 24, 96
#: Bits that must be zero at a boundary before and after the usual length.
STRICT_BITS, LOOSE_BITS = 5, 3
#: One random 32-bit number per byte value, and the bytes that a hash covers.
GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)
WINDOW = 8


def _boundaries(data: np.ndarray) -> tuple[list[int], list[int]]:
    """Places after which the gear hash allows a strict or a loose boundary."""
    gear = GEAR[data]
    reach = 1
    while reach < WINDOW:  # doubles the bytes covered by each hash
        gear[reach:] += gear[:-reach] << np.uint32(reach)
        reach *= 2
    loose = np.flatnonzero(gear >> np.uint32(32 - LOOSE_BITS) == 0)
    strict = loose[gear[loose] >> np.uint32(32 - STRICT_BITS) == 0]
    return (strict + 1).tolist(), (loose + 1).tolist()


def chunk_sets(texts: list[bytes]) -> list[dict[int, int]]:
    """For each text its chunk digests with the chunks' lengths."""
    joined = b"".join(texts)
    strict, loose = _boundaries(np.frombuffer(joined, dtype=np.uint8)) if joined else ([], [])
    strict.append(len(joined) + MOST)
    loose.append(len(joined) + MOST)
    found, start, s, k = [], 0, 0, 0
    for text in texts:
        end, chunks = start + len(text), {}
        while start < end:
            s = bisect_left(strict, start + LEAST, s)
            cut = strict[s]
            if cut >= start + USUAL:
                k = bisect_left(loose, start + USUAL, k)
                cut = min(loose[k], start + MOST)
            if cut > end:
                cut = end
            chunks[zlib.crc32(joined[start:cut])] = cut - start
            start = cut
        found.append(chunks)
    return found


def fingerprint(chunks: dict[int, int]) -> str:
    """Ten hexadecimal digits per chunk, by digest: eight of the digest, two of the length."""
    return "".join([f"{digest:08x}{length:02x}" for digest, length in sorted(chunks.items())])


def containment(chunks: dict[int, int], other: dict[int, int]) -> float:
    """Share of the first text's chunk length whose chunks the other text has.

    Two texts without chunks are alike (1); one without is unlike any other (0).
    """
    if not chunks or not other:
        return float(not chunks and not other)
    return sum([chunks[d] for d in chunks.keys() & other.keys()]) / sum(chunks.values())


def _followed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All documents in stretches of consecutive ids, each ended by the document that follows it.

    Rows are (stretch, follows, doc_id, text), sorted in each partition.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumns(
        {"place": F.coalesce(F.col("doc_id"), F.lit(-(2**63))), "tie": F.xxhash64("text")}
    ).withColumn("size", F.col("place").cast("double"))
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / count for i in range(1, count)]
    bounds = rows.select(F.percentile_approx("size", shares, 20 * count)).first()[0] or [0.0]
    splits = [-float("inf"), *sorted(set(bounds)), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="size", outputCol="stretch").transform(rows)
    # One row per stretch, of which there are at most as many as bounds.
    heads = rows.groupBy("stretch").agg(F.min(F.struct("place", "tie")).alias("head")).orderBy("stretch").collect()
    before = [(heads[i - 1].stretch, h.head.place, h.head.tie) for i, h in enumerate(heads)]
    ends = spark.createDataFrame(before, "ends double, place long, tie long")
    own = F.struct(F.col("stretch"), F.lit(False).alias("follows"))
    also = F.struct(F.col("ends").alias("stretch"), F.lit(True).alias("follows"))
    return (
        rows.join(F.broadcast(ends), ["place", "tie"], "left")
        .withColumn("at", F.explode(F.when(F.col("ends").isNull(), F.array(own)).otherwise(F.array(own, also))))
        .select("at.stretch", "at.follows", "place", "tie", "doc_id", "text")
        .repartition("stretch")
        .sortWithinPartitions("stretch", "follows", "place", "tie")
        .select("stretch", "follows", "doc_id", "text")
    )


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of each document, of an edited copy of it, and how alike they are.

    The edited copy has its last quarter of characters replaced by as many from
    the start of the next document in id order; the last document is followed
    by the first. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A null text is an empty one.
    Documents without an id come first in the order, and those that share an id
    follow each other in an order that their texts decide.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in by_text_size(batches, text=3):
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            if waiting:
                rows.insert(0, waiting)
            waiting = None if rows[-1][1] else rows[-1]
            pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
            texts = [r[3] for r in rows]
            edited = []
            for i in pairs:
                kept = len(texts[i]) - len(texts[i]) // 4
                edited.append((texts[i][:kept] + texts[i + 1][: len(texts[i]) - kept]).encode())
            chunks = chunk_sets([t.encode() for t in texts])
            edits = chunk_sets(edited)
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([rows[i][2] for i in pairs], pa.int64()),
                        pa.array([len(texts[i]) for i in pairs], pa.int64()),
                        pa.array([hashlib.sha256(e).hexdigest() for e in edited]),
                        pa.array([fingerprint(chunks[i]) for i in pairs]),
                        pa.array([fingerprint(e) for e in edits]),
                        pa.array([containment(chunks[i], e) for i, e in zip(pairs, edits)]),
                        pa.array([containment(chunks[i], chunks[i + 1]) for i in pairs]),
                    ],
                    names=names,
                )

    return _followed(docs, id_col, text_col).mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def run_fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited copy and to the next document."""
    return fingerprint_documents(documents(spark, tables_dir))
