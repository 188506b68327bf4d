"""Rearranged documents against a plain version over strings, and their exact restoration."""

import hashlib
import random

import pytest

from lendlens.llm.fill_in_middle import fill_in_middle, restored


def _expected(key, text):
    """The rule stated over whole strings."""
    h = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = ["a", " ", "é", "漢", "😀", "\n", "<", ">", "P", "<P", "S>", "\0", "́"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(500)]
    return [None, "", "a <M> in the text", "<P>", "é" * 700_000, "x" * 1_000_000, *texts]


def test_matches_the_rule_and_restores_every_text(spark, texts):
    # The last columns are named like columns of the results.
    rows = [(i, t, "s", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int").repartition(3)
    found = {r.doc_id: r for r in restored(fill_in_middle(docs)).collect()}
    assert len(found) == len(texts)
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        n, form, prefix, middle, output = _expected(i, text or "")
        row = found[i]
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert row.output_sha256 == _sha(output)
        assert row.text == (text or "") and row.restored_sha256 == _sha(text or "")


def test_text_ids_repeated_ids_and_no_rows(spark):
    rows = [("a", "one two three"), ("a", "one two three"), (None, "four five"), (None, None)]
    docs = spark.createDataFrame(rows, "name string, body string")
    found = restored(fill_in_middle(docs, id_col="name", text_col="body")).collect()
    assert sorted((r.doc_id or "", r.text) for r in found) == [("", ""), ("", "four five")] + [("a", "one two three")] * 2
    assert len({r.output_sha256 for r in found if r.doc_id == "a"}) == 1
    assert restored(fill_in_middle(docs.limit(0), id_col="name", text_col="body")).count() == 0
