"""Hard negatives: rows of another label that score close to an anchor's positives.

The search scans vectors one dimension after the other instead of one vector
after the other (BOND: de Vries et al., 2002). Each anchor reads the dimensions
in the order of its own largest components. After some of them, the least and
greatest values of the remaining dimensions bound every row's final score; rows
that can no longer end in one of the anchor's score windows are dropped. Those
that are left when all dimensions are read have exact scores.

All rows are searched for every anchor, in blocks: anchors are stored in blocks
of bounded size, and each block makes one pass over the stored vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.llm.tables import stored

#: Anchors that one pass over the vectors serves.
ANCHORS = 4096
#: Dimensions read between two looks at the bounds.
STEP = 8
#: Rows whose columns are scanned together.
ROWS = 8192


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times a scale, rounded down, so that scores are exact; null if any is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Columns(NamedTuple):
    """A block of vectors by dimension, with the least and greatest value of each."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    least: np.ndarray
    most: np.ndarray


def columns(ids: np.ndarray, labels: np.ndarray, vectors: pa.ListArray, dimensions: int) -> Columns:
    """Vectors turned into columns; shorter ones end in zeros, and longer ones are cut (the anchors have zeros there)."""
    lengths = vectors.value_lengths().to_numpy()
    flat = vectors.flatten().to_numpy().astype(np.float64)
    if np.all(lengths == dimensions):
        values = np.ascontiguousarray(flat.reshape(-1, dimensions).T)
    else:
        row = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        values = np.zeros((dimensions, len(lengths)))
        used = place < dimensions
        values[place[used], row[used]] = flat[used]
    return Columns(ids, labels, values, values.min(axis=1, initial=np.inf), values.max(axis=1, initial=-np.inf))


def best_in_windows(
    block: Columns, query: np.ndarray, rows: np.ndarray, windows: list[tuple[float, float]], count: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each score window the ``count`` best of the given rows within it: (row numbers, scores).

    Equal scores are ordered by id. Windows include both ends.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = query * block.least, query * block.most
    # What the dimensions from each place on can still add, at least and at most.
    least_left, most_left = (
        np.append(np.cumsum(end[order][::-1])[::-1], 0.0) for end in (np.minimum(*ends), np.maximum(*ends))
    )
    scores = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        part = block.values[read] if len(rows) == len(block.ids) else block.values[np.ix_(read, rows)]
        scores += query[read] @ part
        done = min(at + STEP, len(order))
        low, high = scores + least_left[done], scores + most_left[done]
        alive = np.zeros(len(rows), dtype=bool)
        for floor, top in windows:
            sure = low[(low >= floor) & (high <= top)]
            if len(sure) >= count:  # so many rows are certain to do at least as well
                floor = np.partition(sure, len(sure) - count)[len(sure) - count]
            alive |= (high >= floor) & (low <= top)
        rows, scores = rows[alive], scores[alive]
        if not len(rows):
            break
    found = []
    for floor, top in windows:
        inside = np.flatnonzero((scores >= floor) & (scores <= top))
        best = inside[np.lexsort((block.ids[rows[inside]], -scores[inside]))[:count]]
        found.append((rows[best], scores[best]))
    return found


class Anchor(NamedTuple):
    number: int
    id: int
    label: int
    vector: np.ndarray
    windows: list[tuple[float, float]]


def search(vectors: DataFrame, anchors: list[Anchor], same_label: bool, count: int) -> DataFrame:
    """For each window of each anchor, candidates that hold the ``count`` best rows of its label or of the others.

    Returns anchor (its number), window, id and score. Every task keeps only
    the best it has seen, whatever the number of its rows.
    """
    dimensions = max((len(a.vector) for a in anchors), default=0)
    queries = [np.pad(a.vector, (0, dimensions - len(a.vector))) for a in anchors]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                block = columns(part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(2), dimensions)
                for i, (anchor, query) in enumerate(zip(anchors, queries)):
                    wanted = (block.labels == anchor.label) == same_label
                    if same_label:
                        wanted &= block.ids != anchor.id
                    # A row has to beat those that fill a window already.
                    known = [best.get((i, w)) for w in range(len(anchor.windows))]
                    windows = [
                        (max(floor, k[1][-1]) if k and len(k[1]) == count else floor, top)
                        for (floor, top), k in zip(anchor.windows, known)
                    ]
                    results = best_in_windows(block, query, np.flatnonzero(wanted), windows, count)
                    for w, (rows, scores) in enumerate(results):
                        if len(rows):
                            ids = block.ids[rows]
                            if known[w]:
                                ids, scores = np.append(known[w][0], ids), np.append(known[w][1], scores)
                                order = np.lexsort((ids, -scores))[:count]
                                ids, scores = ids[order], scores[order]
                            best[i, w] = ids, scores
        for (i, w), (ids, scores) in best.items():
            size = len(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(size, anchors[i].number), pa.int64()),
                    pa.array(np.full(size, w), pa.int32()),
                    pa.array(ids, pa.int64()),
                    pa.array(scores.astype(np.int64)),
                ],
                names=["anchor", "window", "id", "score"],
            )

    found = vectors.select("id", "label", "vector").mapInArrow(scan, "anchor long, window int, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score well below the positive.

    Scores are inner products of whole-number vectors (see
    :func:`whole_numbers`), exact up to 2^53. An anchor's positives are the
    best-scoring rows of its label. A negative scores between ``least_percent``
    and ``most_percent`` of the positive's score; the best come first, equal
    scores by smaller id. A positive that scores below zero has no negatives.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows without an id, label or vector take no part. Rows that
    share an id each take part, but never as each other's positive. Vectors may differ in
    length: a shorter one counts as if it ended in zeros. An empty table, and
    one without anchors, gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    rows = stored(rows.dropna(subset=["id", "label", "vector"]), "negatives-vectors")
    chosen = rows.where("is_anchor")
    blocks = -(-chosen.count() // ANCHORS)
    numbered = chosen.repartition(max(blocks, 1)).select("*", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("number"))
    chosen = stored(numbered, "negatives-anchors")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = spark.createDataFrame([], schema)
    for block in range(blocks):
        results = results.unionByName(
            _for_block(rows, chosen.where(F.col("block") == block), positives, negatives, least_percent, most_percent)
        )
    return results


def _for_block(rows: DataFrame, block: DataFrame, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """The results of one block of anchors, of which the driver and every task hold a copy."""
    anchors = {
        r.number: Anchor(r.number, r.id, r.label, np.array(r.vector, dtype=np.float64), [(-np.inf, np.inf)])
        for r in block.select("number", "id", "label", "vector").collect()
    }
    pairs = stored(search(rows, list(anchors.values()), True, positives), "negatives-positives")
    windows: dict[int, list[tuple[float, float]]] = {}
    for r in pairs.orderBy("anchor", "rank").collect():  # at most ``positives`` for each anchor of the block
        windows.setdefault(r.anchor, []).append((-(-least * r.score // 100), most * r.score // 100))
    found = stored(
        search(rows, [anchors[n]._replace(windows=w) for n, w in windows.items()], False, negatives), "negatives-found"
    )
    pairs = pairs.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = block.select(F.col("number").alias("anchor"), F.col("id").alias("anchor_id"))
    return (
        found.select("anchor", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        .join(pairs, ["anchor", "window"])
        .join(names, "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
