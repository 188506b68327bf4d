"""Web pages through WARC files and back, against digests taken from the pages themselves."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lendlens.llm import warc

#: Made up for the test: a page whose text holds a whole record, and one that breaks off in one.
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"
BROKEN = "WARC/1.0\r\nContent-Length: 999999\r\n\r\n"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(8)
    texts = [None, "", None, RECORD * 30, RECORD, BROKEN, "WARC/1.1\r\n", "\r\n\r\n", "é漢😀" * 20_000, "x" * 50_000 + RECORD * 3]
    texts += ["<p>" + "a" * rng.randint(0, 5) for _ in range(150)]
    texts += [RECORD * rng.randint(0, 3) + str(rng.random()) for _ in range(150)]
    return [(i, f"http://a b\r\n/{i}" if i % 9 else None, t) for i, t in enumerate(texts)]


def _expected(pages, least_bytes=0):
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(i, largest.get(html or "", i))
    rows = []
    for i, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        to = largest[html or ""]
        copy = len(data) >= least_bytes and to != i
        rows.append((i, len(data), digest, "revisit" if copy else "response", to if copy else None))
    return rows


@pytest.mark.parametrize("stretch", [700, 40_000, warc.STRETCH_BYTES])
def test_every_page_is_read_back(spark, pages, tmp_path, stretch):
    """Also with stretches shorter than a record, where most begin inside one."""
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(table, f"{tmp_path}/w", least_bytes=5 if stretch == 700 else 0)
    records = warc.read_archives(spark, f"{tmp_path}/w", stretch)
    assert sorted(map(tuple, warc.archived_pages(records).collect())) == _expected(pages, 5 if stretch == 700 else 0)


def test_records_follow_each_other_without_gaps(spark, pages, tmp_path):
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    rows = warc.read_archives(spark, f"{tmp_path}/w", 5_000).orderBy("offset").collect()
    (file,) = (tmp_path / "w").glob("part-*")
    data, at = file.read_bytes(), 0
    for row in rows:
        assert row.offset == at
        header = data.index(b"\r\n\r\n", at) + 4
        assert data[header : header + len(row.content)] == row.content
        assert int(row.headers["content-length"]) == len(row.content)
        at = header + len(row.content) + 4
    assert at == len(data)


def test_repeated_and_missing_ids_and_no_rows(spark, tmp_path):
    rows = [(3, "u", "same", 1), (3, "u", "same", 1), (1, "u", "same", 1), (None, "u", "same", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int")
    warc.write_archives(table, f"{tmp_path}/w")
    found = warc.archived_pages(warc.read_archives(spark, f"{tmp_path}/w"))
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in found.collect()) == [
        (0, "response", None), (1, "revisit", 3), (3, "response", None), (3, "response", None)
    ]
    warc.write_archives(table.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_a_damaged_file_is_reported(spark, pages, tmp_path):
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    (file,) = (tmp_path / "w").glob("part-*")
    data = file.read_bytes()
    at = data.rindex(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc").write_bytes(data[: at - 3] + data[at:])  # deliberately damaged for the test
    for stretch in (5_000, warc.STRETCH_BYTES):
        with pytest.raises(Exception, match="no WARC record at byte"):
            warc.read_archives(spark, f"{tmp_path}/cut", stretch).agg(F.count("*")).collect()
