"""Token counts of whole texts without building their token ids.

Texts are cut into pre-tokens, each piece of text that the tokenizer encodes on
its own. A first pass counts them over the whole corpus and encodes each
different one once, for its number of tokens. In the second pass every document
joins its pre-tokens to these numbers. Those of the commonest pre-tokens are
at hand in every task, which leaves few to shuffle, and none that is common
enough to fill a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.batches import by_text_size
from lendlens.llm.tables import documents, stored
from lendlens.llm.tokens import TokenEncoder, default_tokenizer_file

TOKEN_LIMIT = 1024
#: Pre-tokens whose lengths every task holds.
AT_HAND = 300_000
#: Longer pre-tokens, in bytes, are encoded where they are read: hardly any is read twice.
LONGEST = 100


def pretoken_lengths(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Rows (pretoken, times, n_tokens): each different pre-token, how often the texts hold it, and its tokens.

    Takes rows with a ``text`` column.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_file)
        for batch in by_text_size(batches, text=0):
            coded, _ = encoder.pieces(batch.column(0))
            if len(coded):
                pieces = coded.dictionary.cast(pa.binary())
                times = pa.array(np.bincount(coded.indices.to_numpy(), minlength=len(pieces)))
                short = pc.less_equal(pc.binary_length(pieces), LONGEST)
                yield pa.RecordBatch.from_arrays([pieces.filter(short), times.filter(short)], names=["pretoken", "times"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_file)
        for batch in batches:
            lengths = pa.array(encoder.piece_lengths(batch.column(0)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lengths], names=["pretoken", "times", "n_tokens"])

    counts = texts.select("text").mapInArrow(count, "pretoken binary, times long")
    counts = counts.groupBy("pretoken").agg(F.sum("times").alias("times"))
    return counts.mapInArrow(measure, "pretoken binary, times long, n_tokens long")


def commonest(lengths: DataFrame, most: int) -> DataFrame:
    """The commonest pre-tokens, at most so many, taken in whole levels of frequency."""
    level = F.floor(F.log2("times") * 8)
    held, least = 0, None
    for row in lengths.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return lengths.where(level >= least if least is not None else F.lit(False))


def token_counts(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    limit: int = TOKEN_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
    at_hand: int = AT_HAND,
) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens, over_limit), one per document row.

    Counts are those of encoding each whole text without added special tokens.
    A null text counts as empty, with 0 bytes and 0 tokens. Rows that repeat an
    id, or have none, are counted one by one. Every task holds the lengths of
    ``at_hand`` pre-tokens at most. Intermediate tables go to the session's
    shared checkpoint folder.
    """
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    lengths = stored(pretoken_lengths(docs.select(F.col(text_col).alias("text")), tokenizer_file), "pretoken-lengths")
    known = commonest(lengths, at_hand).select("pretoken", "n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(known.toArrow().combine_chunks())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with the tokens known here, and one for each of its other pre-tokens."""
        encoder = TokenEncoder(tokenizer_file)
        common, tokens = (shared.value.column(i).combine_chunks() for i in (0, 1))
        for batch in by_text_size(batches, text=3):
            coded, first = encoder.pieces(batch.column(3))
            pieces = coded.dictionary.cast(pa.binary())
            found = pc.index_in(pieces, value_set=common)
            each = pc.fill_null(tokens.take(found), 0).to_numpy(zero_copy_only=False).copy()
            here = found.is_valid().to_numpy(zero_copy_only=False)
            long = pc.greater(pc.binary_length(pieces), LONGEST).to_numpy(zero_copy_only=False)
            if long.any():
                each[long] = encoder.piece_lengths(pieces.filter(pa.array(long)))
            code = coded.indices.to_numpy()
            so_far = np.append(0, np.cumsum(each[code]))
            row, doc, size = batch.columns[:3]
            yield _rows(row, doc, size, pa.array(so_far[first[1:]] - so_far[first[:-1]]), pa.nulls(len(row), pa.binary()))
            rare = np.flatnonzero(~(here | long)[code])
            if len(rare):
                owner = np.searchsorted(first, rare, side="right") - 1
                pair, times = np.unique(owner * len(pieces) + code[rare], return_counts=True)
                none = pa.nulls(len(pair), doc.type), pa.nulls(len(pair), pa.int64())
                yield _rows(row.take(pa.array(pair // len(pieces))), *none, pa.array(times), pieces.take(pa.array(pair % len(pieces))))

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = dict(rows.dtypes)["doc_id"]
    counted = stored(rows.mapInArrow(add_up, f"row long, doc_id {kind}, n_bytes long, n long, pretoken binary"), "token-counts")
    rare = counted.where("pretoken is not null").join(lengths, "pretoken")
    rare = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("n_tokens")).alias("more"))
    n_tokens = F.col("n") + F.coalesce("more", F.lit(0))
    return (
        counted.where("pretoken is null")
        .join(rare, "row", "left")
        .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
    )


def _rows(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), names=["row", "doc_id", "n_bytes", "n", "pretoken"])


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts(documents(spark, tables_dir))
