"""Deleting later copies of line runs that repeat within or across documents.

Every line gets an id, and the suffixes of the documents' line sequences are
ranked by prefix doubling: from the order by 2^k lines and the rank of the
suffix 2^k lines on follows the order by twice as many. Suffixes of equal rank
are an interval of the suffix array with so long a common prefix, so two ranks
that overlap tell whether a run of any length repeats. Only lines that occur
more than once take part, as no repeated run holds another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.llm.tables import documents, stored

#: Words that a repeated run must have for its later copies to be deleted.
LEAST_WORDS = 50


def _repeated_lines(texts: DataFrame) -> DataFrame:
    """Rows (row_key, doc_id, pos, line, words) of lines that occur more than once."""
    rows = texts.select("row_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "content"))
    spaces = F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit("")))
    rows = rows.select(
        "row_key", "doc_id", "pos", F.xxhash64("content").alias("line"), F.when(F.trim("content") == "", 0).otherwise(spaces + 1).alias("words")
    )
    again = rows.groupBy("line").count().where("count > 1").select("line")
    return rows.join(again, "line").groupBy("row_key", "pos").agg(F.first("doc_id").alias("doc_id"), F.first("line").alias("line"), F.first("words").alias("words"))


def _least_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """Rows (row_key, pos, size): the shortest runs with enough words from and up to each line.

    Together these runs cover every longer run, so no others need a look.
    """
    document = Window.partitionBy("row_key").orderBy("pos")
    lines = lines.withColumn("stretch", F.col("pos") - F.row_number().over(document))
    stretch = Window.partitionBy("row_key", "stretch")
    so_far = stretch.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("upto", F.sum("words").over(so_far)).withColumn("before", F.col("upto") - F.col("words"))
    lines = lines.withColumns(
        {"first": F.min("pos").over(stretch), "last": F.max("pos").over(stretch), "total": F.max("upto").over(stretch)}
    )
    # Both frames only grow from row to row, so a long stretch takes linear time.
    enough_later = stretch.orderBy(F.col("before").desc()).rangeBetween(Window.unboundedPreceding, -least_words)
    enough_earlier = stretch.orderBy("upto").rangeBetween(Window.unboundedPreceding, -least_words)
    lines = lines.withColumns({"past": F.min("pos").over(enough_later), "ahead": F.max("pos").over(enough_earlier)})
    end = F.coalesce(F.col("past") - 1, F.when(F.col("total") - F.col("before") >= least_words, F.col("last")))
    start = F.coalesce(F.col("ahead") + 1, F.when(F.col("upto") >= least_words, F.col("first")))
    runs = F.array(
        F.struct(F.col("pos"), (end - F.col("pos") + 1).alias("size")), F.struct(start.alias("pos"), (F.col("pos") - start + 1).alias("size"))
    )
    return lines.select("row_key", "doc_id", F.explode(runs).alias("run")).select("row_key", "doc_id", "run.*").where("size is not null").distinct()


def _doubled(ranks: DataFrame, reach: int) -> DataFrame:
    """Ranks by ``2 * reach`` lines from those by ``reach`` lines.

    A rank is a line id and a place among the suffixes that start with it. The
    place moves up by the number of suffixes of equal rank that continue with a
    lower one; these are counted per continuation before they are ordered.
    """
    ahead = Window.partitionBy("row_key").orderBy("pos").rangeBetween(reach, reach)
    following = F.first(F.struct("line", "place")).over(ahead)
    rows = ranks.withColumn("following", F.coalesce(following, F.struct(F.lit(-(2**63)).alias("line"), F.lit(-1).cast("long").alias("place"))))
    lower = Window.partitionBy("line", "place").orderBy("following").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("line", "place", "following").agg(F.count("*").alias("n"))
    moves = counts.select("line", "place", "following", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("lower"))
    return rows.join(moves, ["line", "place", "following"]).select("row_key", "pos", "line", (F.col("place") + F.col("lower")).alias("place"))


def _later_copies(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Those of the runs that equal an earlier one, in order of document id and position."""
    reaches = {1 << r.level for r in runs.select(F.floor(F.log2("size")).alias("level")).distinct().collect()}
    ranks = lines.select("row_key", "pos", "line", F.lit(0).cast("long").alias("place"))
    found, reach = runs.where("false").select("row_key", "pos", "size"), 1
    while reach <= max(reaches, default=0):
        # A run is told by the ranks of its first and of its last ``reach`` lines.
        here = runs.where(F.col("size").between(reach, 2 * reach - 1)).withColumn("tail", F.col("pos") + F.col("size") - reach)
        head = ranks.select("row_key", "pos", F.struct("line", "place").alias("head_rank"))
        tail = ranks.select("row_key", F.col("pos").alias("tail"), F.struct("line", "place").alias("tail_rank"))
        here = here.join(head, ["row_key", "pos"]).join(tail, ["row_key", "tail"])
        same = ["size", "head_rank", "tail_rank"]
        at = F.struct("doc_id", "row_key", "pos")
        firsts = here.groupBy(*same).agg(F.min(at).alias("earliest"), F.count("*").alias("n")).where("n > 1")
        if reach in reaches:  # stored at once, so that no plan holds the joins of several rounds
            found = found.unionByName(stored(here.join(firsts, same).where(at != F.col("earliest")).select("row_key", "pos", "size"), "later-runs"))
        reach *= 2
        if reach <= max(reaches):
            ranks = stored(_doubled(ranks, reach // 2), "suffix-ranks")
    return found


def delete_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies of repeated line runs of ``least_words`` words or more.

    Keeps all rows and columns and adds ``removed_lines``. The copy in the
    document with the least id, and there the first, stays. Texts that lose all
    lines become empty; null texts stay null. Rows that repeat both id and text
    are one document and share its result; a null id is the least. Intermediate
    tables go to the session's shared checkpoint folder.
    """
    key = F.xxhash64(docs[id_col], docs[text_col])
    texts = docs.select(key.alias("row_key"), docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    lines = stored(_repeated_lines(texts), "repeated-lines")
    runs = stored(_least_runs(lines, least_words), "line-runs")
    gone = _later_copies(lines, runs).select("row_key", F.explode(F.expr("sequence(pos, pos + size - 1)")).alias("pos")).distinct()
    island = F.col("pos") - F.row_number().over(Window.partitionBy("row_key").orderBy("pos"))
    spans = gone.withColumn("island", island).groupBy("row_key", "island").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    spans = stored(spans.groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "deleted-spans")
    deleted = spans["spans"]  # told apart by its table: the documents may have a column of that name

    def kept(_, pos):
        return ~F.exists(deleted, lambda s: pos.between(s["first"], s["last"]))

    removed = F.aggregate(deleted, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    text = F.when(deleted.isNull(), docs[text_col]).otherwise(F.array_join(F.filter(F.split(docs[text_col], "\n"), kept), "\n"))
    # The spans grow with the corpus, so they are never broadcast; hashing them spares a sort of the texts.
    joined = docs.join(spans.hint("shuffle_hash"), key == spans["row_key"], "left")
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def run_delete_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts of all documents without later copies of repeated passages of 50 words or more."""
    return delete_repeated_runs(documents(spark, tables_dir).select("doc_id", "text"))
