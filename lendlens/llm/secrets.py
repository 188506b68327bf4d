"""Finding secrets in texts with rules and a character network.

Rules find the known forms: assignments to a secret's usual names, access keys
and long hexadecimal strings. A small convolutional network slides over every
long string, together with the text before and after it. It scores the rules'
findings and adds the other strings that look like secrets. It learns secrets
from the rules' findings and from random keys, and harmless strings from
numbers, long words and joined words: any other string that no rule matches may
be a secret and is not learned from. Its threshold finds at least a set share
of the secrets kept back from training, and lies halfway to the harmless
strings where these score lower.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.batches import by_text_size
from lendlens.llm.tables import documents

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
#: Least length of an assigned value.
ASSIGNED_LENGTH = 12
KINDS = ("assign", "access", "hex", "model")
#: What the network looks at besides the rules' findings: strings as long as an assigned value.
CANDIDATE = re.compile(r"""[A-Za-z0-9+/_][A-Za-z0-9+/_.@!#$%&*?^~-]{10,}[A-Za-z0-9+/_](?:==?(?![\w+/="']))?""")
#: Words and numbers too short to be a secret.
SHORT = re.compile(r"(?<![\w+/=-])(?:[A-Za-z]{1,11}|[0-9]{1,11})(?![\w+/=-])")
#: A word so long that it is a candidate: letters in lower case, perhaps after a capital.
LONG_WORD = re.compile(r"(?<![\w+/=.@-])[A-Z]?[a-z]{11,}(?![\w+/=@-])")
JOINTS = ("", "", "_", "-", "/", ".", "@")
#: Characters that keys and passwords are drawn from.
ALPHABETS = (
    "0123456789abcdef",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-.@!#$%&*?^~",
)

#: Documents searched for training findings, findings used of each label, and recall to keep.
TRAINING_DOCUMENTS, TRAINING_FINDINGS = 40_000, 4000
RECALL = 0.99
#: Characters that the network reads at once: before, inside and after a part of a string.
BEFORE, INSIDE, AFTER = 24, 48, 16
WINDOW = BEFORE + INSIDE + AFTER
SYMBOLS, EMBEDDED, WIDTH, FILTERS = 128, 8, 5, 16

Span = tuple[int, int, int]  # start, number of the kind, end


def rule_findings(text: str) -> list[Span]:
    """All findings of the rules, by start and then kind."""
    found = [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    return sorted(found)


def candidates(text: str, known: list[Span]) -> list[Span]:
    """Long strings that lie in none of the known findings."""
    found, place, covered = [], 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while place < len(known) and known[place][0] <= start:
            covered = max(covered, known[place][2])
            place += 1
        if end > covered:
            found.append((start, 3, end))
    return found


def windows(text: str, start: int, end: int) -> list[str]:
    """What the network reads of a string: all its parts in turn, each with the characters around it."""
    found = []
    for at in range(start, end, INSIDE):
        stop = min(end, at + INSIDE)
        inside = text[at:stop].ljust(INSIDE, "\0")
        found.append(text[max(0, at - BEFORE) : at].rjust(BEFORE, "\0") + inside + text[stop : stop + AFTER].ljust(AFTER, "\0"))
    return found


def _windows(text: str, span: Span) -> list[str]:
    """The windows of a finding; of an assignment, those of its value."""
    start, kind, end = span
    return windows(text, ASSIGNED.match(text, start).start(2) if kind == 0 else start, end)


def harmless_windows(text: str) -> list[str]:
    """Up to two harmless strings as long as a candidate, each in its surroundings.

    One is a long word of the text. The other joins short words from a place in
    the text, and numbers, as names, paths and addresses do. The places and
    numbers depend on the text alone.
    """
    rng = random.Random(zlib.crc32(text.encode()))
    place = rng.randrange(len(text)) if text else 0
    word = LONG_WORD.search(text, place)
    found = windows(text, word.start(), word.end())[:1] if word else []
    return found + [w for w in [joined_words(text, place, rng)] if w]


def joined_words(text: str, place: int, rng: random.Random) -> str | None:
    """The window of short words from a place on, and numbers, joined to one string."""
    first = SHORT.search(text, place)
    if not first:
        return None
    words = SHORT.findall(text, first.start(), first.start() + 200)[:-1] or [first[0]]  # the last may be cut
    case = rng.choice((str, str, str.upper, str.title))
    joint, numbers, length = rng.choice(JOINTS), rng.choice((0, 0.3, 1)), rng.randint(ASSIGNED_LENGTH, 30)
    value = ""
    while len(value) < length:
        for word in words:
            value += (joint if value else "") + (str(rng.randrange(10 ** rng.randint(1, 4))) if rng.random() < numbers else case(word))
    before, after = text[max(0, first.start() - BEFORE) : first.start()], text[first.end() : first.end() + AFTER]
    return windows(before + value[:length] + after, len(before), len(before) + length)[0]


def random_keys(around: list[str], count: int, seed: int = 0) -> list[str]:
    """Windows of keys drawn from the usual characters, each put into one of the given windows."""
    rng = random.Random(seed)
    keys = ("".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(ASSIGNED_LENGTH, INSIDE))) for _ in range(count))
    return [w[:BEFORE] + key.ljust(INSIDE, "\0") + w[-AFTER:] for key in keys for w in [rng.choice(around)]]


def _codes(windows: list[str]) -> np.ndarray:
    """Characters as numbers; all that are not ASCII share one."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(len(windows), WINDOW)
    return np.where(codes < SYMBOLS, codes, 1).astype(np.int64)


@dataclass
class SecretModel:
    """Character embeddings, one convolution with maximum pooling, and a logistic output."""

    weights: dict[str, np.ndarray]
    threshold: float = 1.0

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        seen = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)
        patches = w["embedding"][seen].reshape(len(codes), seen.shape[1], WIDTH * EMBEDDED)
        maps = patches @ w["filters"] + w["filter_bias"]
        best = maps.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(maps, best[:, None], axis=1)[:, 0], 0)
        return seen, patches, best, pooled, 1 / (1 + np.exp(-(pooled @ w["output"] + w["bias"])))

    def scores(self, windows: list[str]) -> np.ndarray:
        """Scores alone: each symbol's part in each filter is looked up, as it never changes after training."""
        w, codes = self.weights, _codes(windows)
        filters = w["filters"].reshape(WIDTH, EMBEDDED, FILTERS)
        parts = np.einsum("se,oef->osf", w["embedding"], filters).astype(np.float32)
        length = WINDOW - WIDTH + 1
        maps = sum(parts[o][codes[:, o : o + length]] for o in range(WIDTH))
        pooled = np.maximum(maps.max(axis=1) + w["filter_bias"], 0)
        return 1 / (1 + np.exp(-(pooled @ w["output"] + w["bias"])))

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        seen, patches, best, pooled, score = self._forward(codes)
        error = (score - labels) / len(labels)
        back = error[:, None] * self.weights["output"] * (pooled > 0)  # row, filter
        chosen = np.take_along_axis(patches, best[:, :, None], axis=1)  # row, filter, patch
        symbols = np.take_along_axis(seen, best[:, :, None], axis=1)
        embedding = np.zeros_like(self.weights["embedding"])
        into = (back[:, :, None] * self.weights["filters"].T).reshape(*back.shape, WIDTH, EMBEDDED)
        np.add.at(embedding, symbols, into)
        return {
            "embedding": embedding,
            "filters": np.einsum("rf,rfp->pf", back, chosen),
            "filter_bias": back.sum(axis=0),
            "output": pooled.T @ error,
            "bias": error.sum(keepdims=True),
        }


def fit(windows: list[str], labels: list[bool], steps: int = 2000, rate: float = 0.01, seed: int = 0) -> SecretModel | None:
    """Train on labelled findings; a fifth is kept back to set the threshold.

    Without findings of both labels there is nothing to learn, and no model.
    """
    if len(set(labels)) < 2:
        return None
    rng = np.random.default_rng(seed)
    shapes = {"embedding": (SYMBOLS, EMBEDDED), "filters": (WIDTH * EMBEDDED, FILTERS), "filter_bias": (FILTERS,), "output": (FILTERS,), "bias": (1,)}
    model = SecretModel({k: rng.normal(0, 0.3, s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()})
    codes, truth = _codes(windows), np.array(labels, dtype=float)
    order = rng.permutation(len(truth))
    held, used = order[::5], order[np.arange(len(order)) % 5 > 0]
    mean = {k: np.zeros(s) for k, s in shapes.items()}
    square = {k: np.zeros(s) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        batch = rng.choice(used, min(64, len(used)), replace=False)
        for k, g in model.gradients(codes[batch], truth[batch]).items():  # Adam
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            model.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    secrets = held[truth[held] > 0] if truth[held].any() else np.flatnonzero(truth)
    model.threshold = float(np.quantile(model._forward(codes[secrets])[-1], 1 - RECALL, method="lower"))
    others = held[truth[held] == 0]
    if len(others):  # where the two are apart, halfway between them: unseen secrets may score a little lower
        highest = float(np.quantile(model._forward(codes[others])[-1], RECALL, method="higher"))
        model.threshold -= max(0.0, model.threshold - highest) / 2
    return model


def labelled_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (window, secret): the rules' findings as secrets, and harmless strings of each text.

    A hexadecimal finding of digits alone, such as an account number, is no
    secret. Strings that no rule matches have no known label and are left out.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, text=0):
            rows = set()
            for text in filter(None, batch.column(0).to_pylist()):
                rows.update((w, not text[f[0] : f[2]].isdigit()) for f in rule_findings(text) for w in _windows(text, f))
                rows.update((w, False) for w in harmless_windows(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.string()), pa.array([s for _, s in rows], pa.bool_())], names=["window", "secret"]
            )

    return docs.select(text_col).mapInArrow(label, "window string, secret boolean").distinct()


def fit_on(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SecretModel | None:
    """Train on at most ``TRAINING_FINDINGS`` findings of each label, and as many random keys as harmless strings.

    They come from about ``TRAINING_DOCUMENTS`` documents, chosen by hash.
    """
    share = int(min(1.0, TRAINING_DOCUMENTS / max(1, docs.count())) * 1_000_000)
    searched = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share)
    found = labelled_findings(searched, id_col, text_col).orderBy(F.xxhash64("window"), "window")
    rows = [r for label in ("secret", "not secret") for r in found.where(label).limit(TRAINING_FINDINGS).collect()]
    keys = random_keys([r.window for r in rows], sum(not r.secret for r in rows))
    return fit([r.window for r in rows] + keys, [r.secret for r in rows] + [True] * len(keys))


def best_scores(model: SecretModel, spans: Iterable[tuple[str, Span]]) -> Iterator[float]:
    """For each string its best window's score; windows are scored a thousand at a time."""
    owned = ((i, w) for i, (text, span) in enumerate(spans) for w in _windows(text, span))
    scored = ((i, s) for part in batched(owned, 1000) for (i, _), s in zip(part, model.scores([w for _, w in part]).tolist()))
    for _, scores in groupby(scored, key=itemgetter(0)):
        yield max(s for _, s in scores)


def find_secrets(docs: DataFrame, model: SecretModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_model, scores), one per document row.

    ``spans`` lists all findings as kind:start:end in characters, by start and
    then kind; ``base_sha256`` is the digest of the same list of the rules'
    findings alone. ``scores`` has the network's score of each of the spans. A null
    text is an empty one. Without a model only the rules find secrets, and
    ``scores`` is null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def listed(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in by_text_size(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            known = [rule_findings(t) for t in texts]
            found = [[(span, None) for span in spans] for spans in known]
            if model:
                found = [[] for _ in texts]
                open_ = [(row, c) for row, text in enumerate(texts) for c in known[row] + candidates(text, known[row])]
                for (row, c), score in zip(open_, best_scores(model, ((texts[row], c) for row, c in open_))):
                    if c[1] < 3 or score >= model.threshold:
                        found[row].append((c, score))
            found = [sorted(f) for f in found]
            counts = [pa.array([sum(s[1] == kind for s in spans) for spans in known], pa.int64()) for kind in range(3)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *counts,
                    pa.array([hashlib.sha256(listed(spans).encode()).hexdigest() for spans in known]),
                    pa.array([listed([span for span, _ in f]) for f in found]),
                    pa.array([len(f) - len(spans) for f, spans in zip(found, known)], pa.int64()),
                    pa.array([[score for _, score in f] if model else None for f in found], pa.list_(pa.float64())),
                ],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_model", "scores"],
            )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        find,
        f"doc_id {dict(texts.dtypes)['doc_id']}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_model long, scores array<double>",
    )


def run_find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, by rules and a network."""
    docs = documents(spark, tables_dir)
    return find_secrets(docs, fit_on(docs))
