"""Finding benchmark passages in training documents with a positional inverted index.

The index lists where a term stands in each document. A passage of a benchmark
item is looked up from its rarest terms: their lists, shifted by the terms'
places in the item, meet where the document may hold the passage. What the
lists let through is compared word by word. Only terms that some passage is
looked up by are indexed, so common words take no space.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.batches import SPLIT_BYTES, by_text_size
from lendlens.llm.tables import benchmark, documents
from lendlens.session import new_work_dir

#: Words of a passage, and the rarest of them that it is looked up by.
WINDOW, LOOKED_UP = 13, 2
#: A document is contaminated if at least one word in so many is part of a passage.
WORDS_PER_HIT = 20
#: Benchmark text handled at once, in bytes; a larger benchmark takes more passes.
BLOCK_BYTES = 8 << 20

#: A to Z in lower case; all other ASCII but digits and letters separates words.
_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode().translate(_WORDS).split()


def windows(item: list[bytes], size: int = WINDOW) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` consecutive words; a shorter item is one run, an empty one none."""
    if len(item) <= size:
        return [tuple(item)] if item else []
    return [tuple(item[i : i + size]) for i in range(len(item) - size + 1)]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (row_key, doc_id, text); rows share a key only if both id and text are equal."""
    return docs.select(
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )


def term_counts(texts: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How often each of the given terms occurs in the texts (one column)."""
    wanted = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in by_text_size(batches, text=0, limit=SPLIT_BYTES):
            for text in batch.column(0).to_pylist():
                found.update(filter(wanted.value.__contains__, words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["term", "n"])

    rows = texts.mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r.term): r.n for r in rows.collect()}


def build_index(texts: DataFrame, terms: list[bytes]) -> DataFrame:
    """Postings (term, row_key, doc_id, places) of the given terms, numbered as listed.

    Each document also has a row with term -1 whose one place is its word count.
    """
    numbers = texts.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value
        for batch in by_text_size(batches, text=2, limit=SPLIT_BYTES):
            rows, found, places = [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                split = words(text)
                rows.append(row)
                found.append(-1)
                places.append([len(split)])
                lists: dict[int, list[int]] = {}
                for place, term in [(i, number[w]) for i, w in enumerate(split) if w in number]:
                    lists.setdefault(term, []).append(place)
                rows.extend([row] * len(lists))
                found.extend(lists.keys())
                places.extend(lists.values())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), batch.column(0).take(at), batch.column(1).take(at), pa.array(places, pa.list_(pa.int32()))],
                names=["term", "row_key", "doc_id", "places"],
            )

    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(post, f"term int, row_key long, doc_id {kind}, places array<int>")


def _lookups(items: list[Row], counts: dict[bytes, int]) -> tuple[list[bytes], list[tuple], list[tuple]]:
    """The terms to index; where items have them; per item, the places of each window's rarest terms."""
    number: dict[bytes, int] = {}
    placed, needed = [], []
    for row, item in enumerate(items):
        text = words(item.text)
        rarity = [counts.get(w, 0) for w in text]
        chosen = set()
        for start in range(max(1, len(text) - WINDOW + 1)):
            places = sorted(range(start, min(start + WINDOW, len(text))), key=lambda i: (rarity[i], i))[:LOOKED_UP]
            if places and rarity[places[0]]:  # a term that no document has rules the window out
                chosen.add(tuple(sorted(places)))
        for place in sorted({p for places in chosen for p in places}):
            placed.append((number.setdefault(text[place], len(number)), row, place))
        if chosen:
            needed.append((row, item.item_id, item.text, sorted(map(list, chosen))))
    return list(number), placed, needed


def phrase_candidates(index: DataFrame, placed: DataFrame, needed: DataFrame, slack: int = 0) -> DataFrame:
    """Rows (row_key, item_id, item_text) of the passages that the shifted lists agree on.

    With ``slack`` the terms may stand up to about that many words from their
    places, which gives proximity matches instead of candidates for exact ones.
    """
    shift = F.col("place") - F.col("item_place")
    if slack:  # each shift counts for two overlapping ranges, so near shifts share one
        half = F.floor(shift / (slack + 1))
        shift = F.explode(F.array(half, half + 1))
    met = (
        index.where("term >= 0")
        .join(placed, "term")
        .select("row_key", "item", "item_place", F.explode("places").alias("place"))
        .select("row_key", "item", "item_place", shift.alias("shift"))
        .groupBy("row_key", "item", "shift")
        .agg(F.collect_set("item_place").alias("met"))
    )
    whole = F.exists("windows", lambda w: F.size(F.array_except(w, F.col("met"))) == 0)
    return met.join(needed, "item").where(whole).select("row_key", "item_id", "item_text").distinct()


def _hits(text: str | None, items: list[dict]) -> tuple[int, list[str]]:
    """Words of the text that lie in a window of the items, and the ids of items with one."""
    found, split = set(), words(text)
    of_window: dict[tuple[bytes, ...], set[str]] = {}
    for item in items:
        for window in windows(words(item["item_text"])):
            of_window.setdefault(window, set()).add(item["item_id"])
    hit = np.zeros(len(split) + 1, dtype=np.int64)
    for size in {len(w) for w in of_window}:
        for start in range(len(split) - size + 1):
            owners = of_window.get(tuple(split[start : start + size]))
            if owners:
                found |= owners
                hit[start] += 1
                hit[start + size] -= 1
    return int((np.cumsum(hit) > 0).sum()), sorted(found)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of each document consists of passages of the benchmark items.

    Returns one row per document row: row_key, doc_id, n_words, n_hit (words
    inside any occurrence of 13 consecutive item words), n_items, items_sha256
    (of the sorted ids of the items found, comma-joined) and contaminated (at
    least one word in twenty is hit). Null texts have no words; rows that
    repeat an id are judged one by one; an item without an id counts under an
    empty one. Intermediate tables go to the session's shared checkpoint folder.
    """
    spark = docs.sparkSession
    texts = _keyed(docs, id_col, text_col)
    items = items.select(
        F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item_id"), F.col(item_text_col).alias("text")
    ).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        counts = term_counts(texts.select("text"), {w for r in rows for w in words(r.text)})
        terms, placed, needed = _lookups(rows, counts)
        path = new_work_dir(spark, "positional-index")
        build_index(texts, terms).write.parquet(path)
        index = spark.read.parquet(path)
        if block == 0:
            lengths = index.where("term = -1").select("row_key", "doc_id", F.col("places")[0].cast("long").alias("n_words"))
        places = spark.createDataFrame(placed, "term int, item int, item_place int")
        passages = spark.createDataFrame(needed, "item int, item_id string, item_text string, windows array<array<int>>")
        candidates = phrase_candidates(index, places, passages)
        found = candidates if found is None else found.unionByName(candidates)

    # Written first, so that Spark knows its size when it plans the join with the texts.
    path = new_work_dir(spark, "passage-candidates")
    found.groupBy("row_key").agg(F.collect_set(F.struct("item_id", "item_text")).alias("items")).write.parquet(path)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, limit=SPLIT_BYTES):
            keys, texts, items = (c.to_pylist() for c in batch.columns)
            hits = [_hits(t, i) for t, i in zip(texts, items)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([h for h, _ in hits], pa.int64()), pa.array([i for _, i in hits], pa.list_(pa.string()))],
                names=["row_key", "n_hit", "items"],
            )

    suspects = texts.select("row_key", "text").join(spark.read.parquet(path), "row_key")
    hits = suspects.mapInArrow(confirm, "row_key long, n_hit long, items array<string>").dropDuplicates(["row_key"])
    path = new_work_dir(spark, "passage-hits")
    hits.write.parquet(path)
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return lengths.join(spark.read.parquet(path), "row_key", "left").select(
        "row_key",
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without the contaminated ones."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "contaminated")
    find_contamination(docs, items, id_col, text_col).where("contaminated").select("row_key").distinct().write.parquet(path)
    gone = spark.read.parquet(path).select(F.col("row_key").alias("_contaminated"))
    return docs.join(gone, F.xxhash64(docs[id_col], docs[text_col]) == gone["_contaminated"], "left_anti")


def run_find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of benchmark passages in every document."""
    return find_contamination(documents(spark, tables_dir), benchmark(spark, tables_dir)).drop("row_key")
