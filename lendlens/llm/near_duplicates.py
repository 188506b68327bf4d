"""Groups of near-duplicate documents by MinHash banding.

Documents with equal shingle sets form a class, of which only the least id goes
on. Classes that agree on a band of their MinHash signature fall into one
bucket, where each is compared with one drawn member only: a star instead of
all pairs. Where a bucket still holds several groups after that, further stars
with new centres join most of them. What is left is compared completely: the
classes that share a rare shingle across groups, unless the number of their
other shingles rules a link out. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.llm.batches import SPLIT_BYTES, by_text_size
from lendlens.llm.components import connected_components
from lendlens.llm.minhash import band_keys, shingles
from lendlens.llm.tables import documents, stored

#: Least Jaccard similarity of linked documents, in percent.
SIMILARITY = 75
#: Draws of bucket centres. Buckets of one group then have several centres, so
#: that members unlike one of them are linked through another.
DRAWS = 4
#: Rounds of stars with new centres. They only save pairs of the complete comparison that follows.
ROUNDS = 3


def _signatures(texts: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, digest, bands); equal shingle sets have equal digests."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, limit=SPLIT_BYTES):
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                    pa.array([band_keys(s).view("int64") if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, limit=SPLIT_BYTES):
            sets = [shingles(t).view("int64") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    return texts.mapInArrow(split, "node long, shingles array<long>")


def _alike(shared: Column, size: Column, other: Column) -> Column:
    """Whether sets of two sizes that share so many members are similar enough."""
    return 100 * shared >= SIMILARITY * (size + other - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(right, "b").join(left, "a").where(_alike(shared, F.size("of_a"), F.size("of_b"))).select(*pairs.columns)


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """Rows (shingle, node, size, rest) for the rarest shingles of each set.

    All sets are ranked in the same order, rarest first, and ``rest`` counts the
    shingles from this one on. The first that two sets share bounds what they
    share at all by the smaller rest, so the last three quarters can't be first
    in similar sets, nor can a shingle that no other set has.
    """
    rows = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("sets"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("sets", "shingle"))
    ranked = rows.join(counts, "shingle").withColumn("rest", F.col("size") - rank + 1)
    return ranked.where(_alike(F.col("rest"), F.col("size"), F.col("rest")) & (F.col("sets") > 1)).select("shingle", "node", "size", "rest")


def _rare_pairs(rare: DataFrame, found: DataFrame) -> DataFrame:
    """All pairs (a, b) that share a rare shingle and may be similar enough, with their two different components.

    The members of a shingle's largest component are compared with those of
    others only, never with each other.
    """
    rows = rare.join(found, "node")
    largest = rows.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max(F.struct("count", "component")).alias("largest"))
    other = rows.join(largest, "shingle").where("component <> largest.component")
    other = other.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "size", "rest")])
    alike = _alike(F.least("rest", "other_rest"), F.col("size"), F.col("other_size"))
    return _across(rows.join(other, "shingle").where("component <> other_component").where(alike))


def _across(pairs: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of nodes with their components (of_x, of_y), whichever comes first."""
    x, y = F.struct("node", "component"), F.struct(F.col("other_node").alias("node"), F.col("other_component").alias("component"))
    ordered = pairs.select(F.least(x, y).alias("x"), F.greatest(x, y).alias("y"))
    ends = F.col("x.node").alias("a"), F.col("y.node").alias("b")
    return ordered.select(*ends, F.col("x.component").alias("of_x"), F.col("y.component").alias("of_y")).distinct()


def _new_stars(buckets: DataFrame, found: DataFrame, turn: int) -> DataFrame:
    """Pairs of each bucket's new centre with its members in other components.

    Every bucket draws for itself, so that a class meets as many centres as it has buckets.
    """
    members = buckets.select("key", "node", "size").join(found, "node")
    draw = F.xxhash64("node", "key", F.lit(turn)).alias("draw")
    centre = F.min(F.struct(draw, "node", "size", "component")).alias("centre")
    centres = members.groupBy("key").agg(centre, (F.min("component") < F.max("component")).alias("mixed")).where("mixed")
    centres = centres.select("key", *[F.col(f"centre.{c}").alias(f"other_{c}") for c in ("node", "size", "component")])
    alike = _alike(F.least("size", "other_size"), F.col("size"), F.col("other_size"))
    return _across(members.join(centres, "key").where("component <> other_component").where(alike))


def _merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """The components of nodes once linked components are one."""
    merged = connected_components(links.select(F.col("of_x").alias("a"), F.col("of_y").alias("b")))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return found.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept), one per document row.

    Documents are linked if they share at least three quarters of their
    five-word shingles. ``component_id`` is the least id that links lead to, and
    the document with that id is the one to keep. A document without words is
    linked with nothing. Rows that repeat an id count as linked with each other.
    A document without an id is linked with nothing and kept, with a null
    component. Intermediate tables go to the session's shared checkpoint folder.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts), "signatures")
    filled = signed.where("doc_id is not null and n_shingles > 0")
    classes = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")

    single = filled.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    keys = single.select(F.posexplode("bands").alias("band", "key"), F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"))
    draw = F.xxhash64("node", F.col("band") % DRAWS)
    centres = keys.groupBy("key").agg(F.min(F.struct(draw.alias("draw"), "node", "size")).alias("centre"), F.count("*").alias("n")).where("n > 1")
    buckets = stored(keys.drop("band").join(centres.drop("n"), "key"), "buckets")
    near = _alike(F.least("size", "centre.size"), F.col("size"), F.col("centre.size"))
    ends = F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")
    stars = buckets.where("node <> centre.node").where(near).select(*ends).distinct()

    involved = stored(buckets.select("node").distinct(), "bucketed")
    sets = stored(_shingle_sets(texts.join(involved, F.col("doc_id") == F.col("node"), "left_semi")).dropDuplicates(["node"]), "shingle-sets")
    groups = connected_components(_confirmed(stars, sets))
    component = F.coalesce("component", "node").alias("component")
    found = stored(involved.join(groups, "node", "left").select("node", component), "groups")
    for turn in range(ROUNDS):
        links = stored(_confirmed(_new_stars(buckets, found, turn), sets), "star-links")
        if links.isEmpty():
            break
        found = stored(_merged(found, links), "groups")

    # Groups that meet in a bucket may still be linked by members not compared yet.
    meeting = buckets.join(found, "node").select("key", "component").distinct()
    mixed = meeting.groupBy("key").count().where("count > 1")
    unsettled = meeting.join(mixed, "key", "left_semi").select("component").distinct()
    rare = stored(_rare_shingles(sets.join(found.join(unsettled, "component", "left_semi"), "node", "left_semi")), "rare-shingles")
    found = _merged(found, stored(_confirmed(_rare_pairs(rare, found), sets), "links"))

    members = classes.join(found, "node", "left").select("digest", component)
    group = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        signed.drop("bands")
        .join(members, "digest", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), group))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, with only one row of each group: that with the least id.

    Rows are grouped by their texts, also where they repeat an id or have none.
    Of texts without words, only rows that agree in id and text are copies.
    """
    row = "row"
    while row in docs.columns:
        row = f"_{row}"
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = near_duplicates(rows, row, text_col).select(F.col("doc_id").alias("row"), "n_shingles", F.col("component_id").alias("linked"))
    ids = rows.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    wordless = F.col("n_shingles") == 0
    group = F.when(~wordless, F.col("linked")).alias("linked"), F.when(wordless, F.struct("id", "text")).alias("same")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))["row"].alias(row)
    kept = stored(found.join(ids, "row").groupBy(*group).agg(first).select(row), "near-kept")
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(documents(spark, tables_dir))
