"""Rearranging documents so that a model learns to fill in their middle.

A document is kept as a piece table: a list of pieces, each a stretch of an
immutable buffer. One buffer holds the document, the other the marks. Cutting
splits a piece, an arrangement puts the pieces and marks in another order, and
the inverse order restores the text. Hashes run over the pieces one by one, so
no copy of a text is made to hash it.

Where a text is cut, and in which form it is written, follows from its id
alone: the same document gives the same result in every run and on every
executor.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.batches import by_text_size
from lendlens.llm.tables import documents

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKS = PREFIX + SUFFIX + MIDDLE
#: The order in which each form writes the parts of a text.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_IN_TEXT = (PREFIX, MIDDLE, SUFFIX)


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer that never changes."""

    buffer: memoryview
    start: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """The piece split at places that are given in ascending order, from its start."""
        edges = [self.start, *(self.start + p for p in places), self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]


def mark(name: bytes) -> Piece:
    at = _MARKS.index(name)
    return Piece(memoryview(_MARKS), at, at + len(name))


def written(pieces: list[Piece]) -> bytes:
    return b"".join(p.buffer[p.start : p.end] for p in pieces)


def sha256(pieces: list[Piece]) -> str:
    digest = hashlib.sha256()
    for p in pieces:
        digest.update(p.buffer[p.start : p.end])
    return digest.hexdigest()


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each after its mark."""
    named = dict(zip(_IN_TEXT, parts))
    return [piece for name in FORMS[form] for piece in (mark(name), named[name])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The text's pieces in their first order, found in what was written.

    The text itself holds no mark (it would have been left plain), so each mark
    occurs once.
    """
    whole = Piece(memoryview(output), 0, len(output))
    if form not in FORMS:
        return [whole]
    order = FORMS[form]
    starts = [output.index(name) for name in order]
    ends = [*starts[1:], len(output)]
    named = {name: Piece(whole.buffer, a + len(name), b) for name, a, b in zip(order, starts, ends)}
    return [named[name] for name in _IN_TEXT]


def _bytes_before(text: bytes, n: int, chars: list[int]) -> list[int]:
    """Bytes that the first so many characters take, for each number in ``chars``."""
    if n == len(text):
        return chars
    first_bytes = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return [int(first_bytes[c]) if c < n else len(text) for c in chars]


def _length(text: bytes) -> int:
    return len(text) if text.isascii() else int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def transformed(key: str, text: bytes, seed: int, share: int, spm_share: int) -> tuple[int, str, int | None, int | None, list[Piece]]:
    """Length in characters, form, prefix and middle length, and the output's pieces of one text."""
    n = _length(text)
    whole = Piece(memoryview(text), 0, len(text))
    one, two, chance, kind = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
    if not text or chance % 100 >= share or any(name in text for name in _IN_TEXT):
        return n, "plain", None, None, [whole]
    first, second = sorted((one % (n + 1), two % (n + 1)))
    form = "spm" if kind % 100 < spm_share else "psm"
    return n, form, first, second - first, arrange(whole.cut(*_bytes_before(text, n, [first, second])), form)


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    share: int = 90,
    spm_share: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document rearranged for filling in its middle.

    ``share`` percent of the documents are rearranged, of these ``spm_share``
    percent with the suffix first (form "spm") and the others with the prefix
    first ("psm"). Empty texts, and those that hold a mark themselves, stay as
    they are ("plain").

    Returns one row per input row: doc_id, n (characters), form, prefix_chars
    and middle_chars (null if plain), output_sha256 and output. A null text is
    an empty one. Rows that repeat an id are cut by the same draw; a null id
    draws like an empty one. An empty table gives no rows.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, text=2):
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            found = [transformed(k, t, seed, share, spm_share) for k, t in zip(batch.column(1).to_pylist(), texts)]
            n, form, prefix, middle, pieces = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(form),
                    pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()),
                    pa.array([sha256(p) for p in pieces]),
                    pa.array([written(p) for p in pieces], pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "output"],
            )

    key = F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("key")
    rows = docs.select(F.col(id_col).alias("doc_id"), key, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        rearrange,
        f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, output string",
    )


def restored(outputs: DataFrame) -> DataFrame:
    """The documents from rows with ``form`` and ``output`` alone: adds ``text`` and ``restored_sha256``.

    Takes the result of :func:`fill_in_middle`, also after it was stored.
    """
    names = [c for c in outputs.columns if c != "output"]

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, text=len(names)):
            forms = batch.column(names.index("form")).to_pylist()
            pieces = [restore(o, f) for o, f in zip(batch.column(len(names)).cast(pa.binary()).to_pylist(), forms)]
            texts = pa.array([written(p) for p in pieces], pa.binary()).cast(pa.string())
            sums = pa.array([sha256(p) for p in pieces])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts, sums], names=[*names, "text", "restored_sha256"])

    rows = outputs.select(*names, "output")
    schema = rows.drop("output").schema.add("text", "string").add("restored_sha256", "string")
    return rows.mapInArrow(undo, schema)


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the outputs and of the texts restored from them."""
    return restored(fill_in_middle(documents(spark, tables_dir))).drop("text")
