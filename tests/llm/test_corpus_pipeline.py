"""All stages of the corpus pipeline in turn, over a small corpus with known faults."""

import random

import pytest

import corpus_pipeline
from lendlens.llm import tables


def _words(rng, count, letters):
    """Made-up words of one language."""
    return [rng.choice(letters) + rng.choice(letters) + rng.choice(letters) for _ in range(count)]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    letters = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ein", "ung", "ber", "zu"]}
    texts = [" ".join(_words(rng, 120, letters[lang])) for lang in ["aa", "bb"] * 60]
    near = texts[3].split()
    near[60] = "changed"
    passage = "\n".join(" ".join(_words(rng, 15, letters["aa"])) for _ in range(4))
    item = " ".join(_words(rng, 40, letters["bb"]))
    extra = {
        500: "12345 !!! 678",
        501: None,
        502: texts[2],
        503: " ".join(near),
        504: " ".join(_words(rng, 40, letters["bb"])) + "\n" + passage + "\nfirst end",
        505: " ".join(_words(rng, 40, letters["bb"])) + "\n" + passage + "\nsecond end",
        506: " ".join(_words(rng, 30, letters["bb"])) + " " + item,
    }
    rows = [(i, t, ["aa", "bb"][i % 2], "s", len(t), "k", "r") for i, t in enumerate(texts)]
    rows += [(i, t, "bb", "s", len(t or ""), "k", "r") for i, t in extra.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars int, _key string, row string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_drops_its_own_and_keeps_the_rest(spark, tables_dir):
    docs, gone = tables.documents(spark, tables_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = tables.stored(stage(spark, docs, tables_dir), "stage")
        assert kept.columns == docs.columns
        before, after = ({r.doc_id: r.text for r in df.select("doc_id", "text").collect()} for df in (docs, kept))
        gone[name] = before.keys() - after.keys()
        if name == "repeated passages":
            assert after[505].endswith("\nsecond end") and len(after[505].split("\n")) == 2 and after[504] == before[504]
        docs = kept
    assert gone["language"] == {500, 501}
    assert gone["repeated passages"] == {502} and gone["near duplicates"] == {503}
    assert gone["benchmark text"] == {506}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.collect()}


def test_an_empty_corpus(spark, tables_dir, tmp_path):
    tables.documents(spark, tables_dir).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    tables.benchmark(spark, tables_dir).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
