"""Language identification with averaged subword embeddings and a linear softmax.

A text's feature is the average of the embeddings of its hashed subwords: byte
n-grams inside words, with the spaces around a word as its borders. A linear
softmax on top gives a probability per language. Both are trained together by
stochastic gradient descent in numpy. Probabilities are calibrated with a
temperature, and texts below a calibrated confidence can be rejected.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.batches import by_text_size
from lendlens.llm.tables import documents

UNKNOWN = "und"
#: Documents that a model is fitted on at most.
TRAINING_DOCUMENTS = 4000
#: Hashed subwords, embedding size and n-gram lengths in bytes.
BUCKETS, DIMENSIONS, NGRAMS = 1 << 15, 8, (2, 3, 4)
#: Bytes of text scored at once; each takes about a hundred bytes of memory.
SCORED_BYTES = 1 << 20
#: Gradient steps of 64 texts, whatever the number of training texts.
STEPS = 500
#: Share of correctly labelled texts that the rejection threshold must keep. It
#: never exceeds SURE: a language likelier than all others together is no guess.
KEPT, SURE = 0.999, 0.5

#: ASCII letters in lower case; anything else in ASCII separates words.
_LOWER = np.full(256, 0x20, dtype=np.uint8)
_LOWER[0x80:] = np.arange(0x80, 0x100)
_LOWER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LOWER[0x41:0x5B] = np.arange(0x61, 0x7B)


def subwords(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every subword of the texts, and the number of its text."""
    data = _LOWER[np.frombuffer(b" ".join([b"", *texts, b"   "]), dtype=np.uint8)]
    text = np.repeat(np.arange(len(texts) + 1, dtype=np.int32), [len(t) + 1 for t in texts] + [4])
    inner = data != 0x20
    buckets, owners = [], []
    for n in NGRAMS:
        key = np.zeros(len(data) - n + 1, dtype=np.uint32)
        for i in range(n):
            key = key * np.uint32(0x01000193) ^ data[i : len(key) + i]
        whole = np.ones(len(key), dtype=bool)
        for i in range(1, n - 1):  # only the ends may be the borders of a word
            whole &= inner[i : len(key) + i]
        whole &= inner[: len(key)] | inner[n - 1 :]
        key = (key[whole] * np.uint32(0x9E3779B1)) >> np.uint32(17)
        buckets.append(key.astype(np.int32))
        owners.append(text[: len(whole)][whole])
    return np.concatenate(buckets), np.concatenate(owners)


class Shares(NamedTuple):
    """The different subwords of some texts: bucket, share of the text's subwords, and number of the text."""

    buckets: np.ndarray
    shares: np.ndarray
    owners: np.ndarray

    def averaged(self, table: np.ndarray, texts: int) -> np.ndarray:
        """Mean of the table's rows over each text's subwords; zero without any."""
        columns = [np.bincount(self.owners, table[self.buckets, i] * self.shares, minlength=texts) for i in range(table.shape[1])]
        return np.stack(columns, 1)


def subword_shares(texts: list[bytes]) -> Shares:
    buckets, owners = subwords(texts)
    found, times = np.unique(owners.astype(np.int64) * BUCKETS + buckets, return_counts=True)
    owners = found // BUCKETS
    totals = np.bincount(owners, times, minlength=len(texts))
    return Shares((found % BUCKETS).astype(np.int32), (times / totals[owners]).astype(np.float32), owners.astype(np.int32))


@dataclass
class LanguageModel:
    """``scores`` holds each bucket's embedding already multiplied with the softmax weights."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: list[bytes]) -> np.ndarray:
        return subword_shares(texts).averaged(self.scores, len(texts)) + self.bias

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        return _softmax(self.logits(texts) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], steps: int = STEPS, rate: float = 8.0, seed: int = 0) -> LanguageModel:
    """Train on texts given by their subwords' buckets and shares; every fifth is kept back to calibrate the model.

    One language, or none, gives a model that always names it, or ``und``.
    """
    languages = sorted(set(labels)) or [UNKNOWN]
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    code = np.array([languages.index(x) for x in labels], dtype=np.int64)

    def joined(chosen: np.ndarray) -> Shares:
        buckets, shares = zip(*(texts[i] for i in chosen))
        return Shares(np.concatenate(buckets), np.concatenate(shares), np.repeat(np.arange(len(chosen), dtype=np.int32), list(map(len, buckets))))

    order = rng.permutation(len(texts))
    held, used = order[::5], order[np.arange(len(order)) % 5 > 0]
    batches = [used[i : i + 64] for i in range(0, len(used), 64)]
    epochs = -(-steps // len(batches)) if batches else 0
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(batches)):
            batch, read = batches[i], joined(batches[i])
            mean = read.averaged(table, len(batch)).astype(np.float32)
            error = _softmax(mean @ weights + bias).astype(np.float32)
            error[np.arange(len(batch)), code[batch]] -= 1
            error /= len(batch)
            back = error @ weights.T
            weights -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
            for k in range(DIMENSIONS):
                table[:, k] -= step * np.bincount(read.buckets, back[read.owners, k] * read.shares, minlength=BUCKETS).astype(np.float32)
    model = LanguageModel(languages, table @ weights, bias)
    if len(held) and len(languages) > 1:
        logits = joined(held).averaged(model.scores, len(held)) + bias
        right = (np.arange(len(held)), code[held])
        heats = np.geomspace(0.3, 20, 60)
        loss = [-np.log(_softmax(logits / h)[right] + 1e-12).mean() for h in heats]
        model.temperature = float(heats[int(np.argmin(loss))])
        best = _softmax(logits / model.temperature)
        good = best.argmax(axis=1) == code[held]
        if good.any():
            model.threshold = min(SURE, float(np.quantile(best.max(axis=1)[good], 1 - KEPT)))
    return model


def quotas(counts: dict[str, int], total: int) -> dict[str, int]:
    """Texts to draw per label: all of a rare one, and of the others equally many."""
    drawn = {}
    for i, (label, count) in enumerate(sorted(counts.items(), key=lambda c: (c[1], c[0]))):
        drawn[label] = min(count, -(-(total - sum(drawn.values())) // (len(counts) - i)))
    return drawn


def _drawn(texts: DataFrame) -> list[Row]:
    """Rows (draw, label) of the texts to train on: those of each label with the least draws."""
    counts = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    wanted = {label: n for label, n in quotas(counts, TRAINING_DOCUMENTS).items() if n}
    # Draws are even over 64 bits, so that this bound lets somewhat more than the wanted number through.
    shares = {label: min(1.0, (n + 8 * n**0.5 + 32) / counts[label]) for label, n in wanted.items()}
    bounds = [(label, min((1 << 63) - 1, int(share * 2.0**64) - (1 << 63))) for label, share in shares.items()]
    bounds = texts.sparkSession.createDataFrame(bounds, "label string, bound long")
    found = sorted(texts.join(F.broadcast(bounds), "label").where("draw <= bound").select("draw", "label").collect())
    places = Counter()
    chosen = []
    for row in found:
        places[row.label] += 1
        if places[row.label] <= wanted[row.label]:
            chosen.append(row)
    return chosen


def training_texts(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Rows (draw, label, text): at most ``TRAINING_DOCUMENTS`` different texts, chosen per label by a hash of the text.

    Rows without a text or a label are left out, however many they are. A
    repeated text counts once, with the least of its labels.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).dropna()
    known = known.withColumn("draw", F.xxhash64("text"))
    chosen = _drawn(known.groupBy("draw").agg(F.min("label").alias("label")))
    draws = labelled.sparkSession.createDataFrame(chosen, "draw long, label string")
    return known.drop("label").join(F.broadcast(draws), "draw").groupBy("draw", "label").agg(F.min("text").alias("text"))


def fit_on(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Train on the whole of each of the :func:`training_texts`.

    Every task counts the subwords of its texts. One task trains on these
    counts, whose number the choice of texts bounds, and returns the model.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, text=2, limit=SCORED_BYTES):
            read = subword_shares([t.encode() for t in batch.column(2).to_pylist()])
            ends = pa.array(np.searchsorted(read.owners, np.arange(len(batch) + 1)).astype(np.int32))
            buckets, shares = (pa.ListArray.from_arrays(ends, pa.array(x)) for x in read[:2])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], buckets, shares], names=["draw", "label", "buckets", "shares"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            lists = [[x.values.to_numpy() for x in batch.column(i)] for i in (2, 3)]
            rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), *lists)
        rows.sort(key=lambda r: r[0])
        model = fit([r[2:] for r in rows], [r[1] for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    texts = training_texts(labelled, text_col, label_col).select("draw", "label", "text")
    counted = texts.mapInArrow(count, "draw long, label string, buckets array<int>, shares array<float>")
    return pickle.loads(counted.repartition(1).mapInArrow(train, "model binary").first()["model"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Column with a struct of ``lang_pred`` and ``score`` for the whole of each text.

    The score is the calibrated probability of the predicted language. A text
    that is null or has no letters is ``und`` with score 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, found = shared.value, []
        rows = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], names=["text"])
        for part in by_text_size([rows], text=0, limit=SCORED_BYTES):
            parts = [t or "" for t in part.column(0).to_pylist()]
            chances = model.probabilities([t.encode() for t in parts])
            for text, row in zip(parts, chances):
                known = any(map(str.isalpha, text))
                found.append((model.languages[row.argmax()], float(row.max())) if known else (UNKNOWN, 0.0))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)


def confident(text: Column, model: LanguageModel) -> Column:
    """Whether a text's language is known with at least the calibrated confidence."""
    found = language_of(text, model)
    return (found["lang_pred"] != UNKNOWN) & (found["score"] >= model.threshold)


def held_out(doc_id: Column) -> Column:
    """Marks a fixed quarter of the documents that no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw a quarter of them."""
    docs = documents(spark, tables_dir)
    model = fit_on(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
