"""Web pages as WARC archives, written and read in parallel.

Writing is a plain Spark text write: each row is one record, so Spark commits
the files and any store that it writes to will do. A page whose content another
page holds already is written as a short revisit record that refers to it.

A WARC file has no index, and a page may itself contain what looks like a
record, so a task that starts in the middle of a file cannot tell a record from
a page's text. Reading therefore takes two passes. First, a task for each
stretch of a file lists every place where a record may begin, with the place
where the records that follow from it leave the stretch. Pointer jumping from the
start of each file then keeps only the places that records lead to. The second
pass reads the records from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.tables import stored
from lendlens.session import new_work_dir

END = "\r\n"
#: Bytes of a file that one task searches and reads.
STRETCH_BYTES = 32 << 20
#: Bytes of record content that a task hands on at once, and the longest header of a record.
BATCH_BYTES, HEADER_BYTES = 8 << 20, 64 << 10
PAGE_URN = "urn:page:"

_FIRST_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)[ \t]*\r\n", re.IGNORECASE)


# ---------------------------------------------------------------------------
# Writing


def payload_digest(payload: Column) -> Column:
    """The SHA-1 digest of a payload in base 32, as WARC headers give it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Rows (page_id, payload_digest, refers_to) for pages whose content a page with a larger id has.

    Takes rows with a page_id and the payload's digest and size. Contents that
    only one page has, usually most, leave before the join.
    """
    pages = pages.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
    kept = pages.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    kept = kept.where("first < refers_to").drop("first")
    return pages.join(kept, "payload_digest").where("page_id < refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to WARC files in a new folder.

    Of pages with equal contents of at least ``least_bytes``, the one with the
    largest id is written in full and the others refer to it. A null content is
    an empty one. Pages without an id are always written in full, and so is
    every row that repeats the largest id. An empty table gives no records.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        payload_digest(html.cast("binary")).alias("payload_digest"),
    )
    # Once stored, its size is known: Spark then broadcasts it if it is small and
    # the pages stay where they are.
    again = stored(revisits(rows.select("page_id", "payload_bytes", "payload_digest"), least_bytes), "warc-revisits")
    rows = rows.join(again, ["page_id", "payload_digest"], "left")
    is_copy = F.col("refers_to").isNotNull()
    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(END + END),
    )
    block = F.concat(answer, F.when(is_copy, "").otherwise(F.col("html")))
    refers = F.concat(
        F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}WARC-Refers-To: <{PAGE_URN}"),
        F.col("refers_to").cast("string"),
        F.lit(f">{END}"),
    )
    fields = [
        F.lit(f"WARC/1.1{END}WARC-Type: "),
        F.when(is_copy, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: <{PAGE_URN}"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">{END}WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}{END}WARC-Target-URI: "),
        F.col("url"),
        F.lit(f"{END}WARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.lit(END),
        F.when(is_copy, refers).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{END}Content-Length: "),
        (F.octet_length(answer) + F.when(is_copy, 0).otherwise(F.col("payload_bytes"))).cast("string"),
        F.lit(END + END),
        block,
    ]
    rows.select(F.concat(*fields)).write.option("lineSep", END + END).text(path)


# ---------------------------------------------------------------------------
# Reading


def _opened(path: str) -> BinaryIO:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _header(data: bytes, at: int) -> tuple[int, int] | None:
    """Where the header of a record at ``at`` ends and its content ends, or None if there is no record."""
    if not _FIRST_LINE.match(data, at):
        return None
    end = data.find(b"\r\n\r\n", at, at + HEADER_BYTES)
    length = _LENGTH.search(data, at, end + 2) if end >= 0 else None
    return (end + 4, end + 4 + int(length[1])) if length else None


def possible_records(file: BinaryIO, start: int, end: int) -> tuple[list[int], list[int]]:
    """Places in a stretch where a record may begin, each with the place where its followers leave the stretch.

    A place whose followers run into something that is no record is left out: it is
    part of a page's text, or the file is damaged, which reading it will show.
    """
    file.seek(start)
    data = file.read(end - start + HEADER_BYTES)
    leaves: dict[int, int] = {}
    places = [m.start() for m in _FIRST_LINE.finditer(data, 0, end - start + 9) if m.start() < end - start]
    for at in reversed(places):  # a record's followers are known before it
        found = _header(data, at)
        if found:
            after = found[1] + 4
            leaf = start + after if start + after >= end else leaves.get(after)
            if leaf is not None:
                leaves[at] = leaf
    return [start + at for at in leaves], list(leaves.values())


def _stretches(spark: SparkSession, path: str, stretch_bytes: int) -> tuple[DataFrame, int, int]:
    """Rows (file, start, end), how many there are, and the most that one file has."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "length")
    parts = files.select("file", "length", F.explode(F.expr(f"sequence(0L, length - 1, {stretch_bytes}L)")).alias("start"))
    parts = parts.select("file", "start", F.least(F.col("start") + stretch_bytes, "length").alias("end"))
    total, longest = files.agg(
        F.sum(F.ceil(F.col("length") / stretch_bytes)), F.max(F.ceil(F.col("length") / stretch_bytes))
    ).first()
    return parts, total or 0, longest or 0


def record_starts(parts: DataFrame, tasks: int, longest: int) -> DataFrame:
    """Rows (file, first): where the first true record of each stretch begins.

    In each round, pointers reach twice as far and the places found so far lead to as many
    more, so a file of n stretches takes log2(n) rounds.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                with _opened(path) as file:
                    places, leaves = possible_records(file, start, end)
                names = pa.array([path] * len(places), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [names, pa.array(places, pa.int64()), pa.array(leaves, pa.int64())], names=["file", "at", "to"]
                )

    reached = parts.where("start = 0").select("file", F.col("start").alias("at"))
    if longest < 2:
        return reached.withColumnRenamed("at", "first")
    found = parts.repartition(tasks).mapInArrow(search, "file string, at long, to long")
    found = stored(found, "warc-places")
    # Only places that others lead to can be on a path through several stretches.
    entered = found.select("file", F.col("to").alias("at")).distinct()
    pointers = stored(found.join(entered.unionByName(reached).distinct(), ["file", "at"]), "warc-pointers")
    hops = 1
    while hops < longest:
        further = reached.join(pointers, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = stored(reached.unionByName(further).distinct(), "warc-reached")
        onward = pointers.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        pointers = stored(pointers.join(onward, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "warc-pointers")
        hops *= 2
    return reached.withColumnRenamed("at", "first")


def read_archives(spark: SparkSession, path: str, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """All records of the uncompressed WARC files in a folder.

    Returns file, offset, headers (a map with lower-case names) and content (all
    bytes after the header). A file that does not hold a record where one must begin
    raises an error that names the place. Files are opened from the executors
    by the path that Spark lists them under.
    """
    parts, tasks, longest = _stretches(spark, path, stretch_bytes)
    firsts = record_starts(parts, max(tasks, 1), longest)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first, end in zip(*(c.to_pylist() for c in batch.columns)):
                yield from _records(name, first, end)

    stretch = F.expr(f"first - first % {stretch_bytes}L").alias("start")
    work = parts.join(firsts.select("file", "first", stretch), ["file", "start"]).select("file", "first", "end")
    return work.repartition(max(tasks, 1)).mapInArrow(
        read, "file string, offset long, headers map<string,string>, content binary"
    )


def _records(path: str, at: int, end: int) -> Iterator[pa.RecordBatch]:
    """The records that begin from ``at`` to before ``end``, in batches of bounded size."""
    rows, size = [], 0
    with _opened(path) as file:
        while at < end:
            file.seek(at)
            head = file.read(HEADER_BYTES)
            found = _header(head, 0)
            if not found:
                raise ValueError(f"no WARC record at byte {at} of {path}")
            begins, ends = found
            content = head[begins:ends]
            content += file.read(ends - begins - len(content))
            if len(content) < ends - begins:
                raise ValueError(f"the WARC record at byte {at} of {path} is cut off")
            lines = head[: begins - 4].decode("utf-8", "replace").split(END)[1:]
            headers = [(k.strip().lower(), v.strip()) for k, _, v in (line.partition(":") for line in lines)]
            rows.append((path, at, list(dict(headers).items()), content))
            size += len(content)
            at += ends + 4
            if size >= BATCH_BYTES or at >= end:
                yield _batch(rows)
                rows, size = [], 0


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary())
    columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["file", "offset", "headers", "content"])


def archived_pages(records: DataFrame) -> DataFrame:
    """What the archives say of each page.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    Size and digest are those of the full content: a page written in full is
    measured, a revisit states them in its headers.
    """
    text = F.col("content").cast("string")
    answer = F.substring_index(text, END + END, 1)
    payload = F.expr("substring(content, octet_length(answer) + 5)")
    is_copy = F.col("type") == "revisit"

    def page(name: str) -> Column:
        return F.regexp_extract(F.col("headers")[name], f"^<{PAGE_URN}(-?[0-9]+)>$", 1).try_cast("long")

    return (
        records.withColumns({"answer": answer, "type": F.col("headers")["warc-type"]})
        .select(
            page("warc-record-id").alias("page_id"),
            F.when(is_copy, F.regexp_extract("answer", r"(?i)\r\nContent-Length: *([0-9]+)", 1).cast("long"))
            .otherwise(F.octet_length(payload))
            .alias("payload_bytes"),
            F.when(is_copy, F.regexp_extract(F.col("headers")["warc-payload-digest"], "^sha1:(.*)$", 1))
            .otherwise(payload_digest(payload))
            .alias("payload_digest"),
            F.col("type").alias("record_type"),
            page("warc-refers-to").alias("refers_to"),
        )
    )


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, then list every page from the files."""
    path = new_work_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return archived_pages(read_archives(spark, path))
