"""Packing documents into training sequences of even attention cost.

A document's cost is estimated as a linear part (its tokens) plus a quadratic
one (attention among them). Documents are taken from the costliest down, and
each goes to the sequence with the lowest cost so far that has room for it. Only
a document that no sequence has room for is cut.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.batches import by_text_size
from lendlens.llm.tables import documents
from lendlens.llm.tokens import TokenEncoder, default_tokenizer_file

SEQUENCE_LENGTH = 1024
END_ID = 0
#: Cost of a token besides attention, in units of one attended pair of tokens.
TOKEN_COST = 512
#: Bytes of text packed together; token ids and pieces take many times that.
PACKED_BYTES = 2 << 20


def attention_cost(length: int, token_cost: float = TOKEN_COST) -> float:
    return token_cost * length + length * length


def assign(lengths: np.ndarray, capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover all documents.

    Full sequences are cut from long documents first. The rest is dealt out to
    as few sequences as can hold it, so less than one sequence of padding is left.
    """
    pieces, opened = [], 0
    rest = []
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, opened, 0))
            opened += 1
        if length % capacity:
            rest.append((length % capacity, doc, length - length % capacity))
    count = -(-sum(r[0] for r in rest) // capacity)
    room: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]  # by free tokens: heap of cost, sequence
    room[capacity] = [(0.0, opened + i) for i in range(count)]
    least = np.full(capacity + 1, np.inf)  # cost of each heap's first
    least[capacity] = 0 if count else np.inf
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            free = length + int(least[length:].argmin())
            if least[free] == np.inf:  # no room for all of it: fill the cheapest sequence
                free = 1 + int(least[1:].argmin())
            cost, sequence = heapq.heappop(room[free])
            least[free] = room[free][0][0] if room[free] else np.inf
            part = min(length, free)
            pieces.append((doc, start, part, sequence, capacity - free))
            if part < free:
                heapq.heappush(room[free - part], (cost + attention_cost(part), sequence))
                least[free - part] = room[free - part][0][0]
            start, length = start + part, length - part
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns one row per piece of a document: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id and offset, and with ``with_ids`` the token ids.
    Each task packs about 2 MB of its texts at a time; as documents may be cut,
    only the last sequences of each such batch can have padding. A null text
    is an empty one, which still has its end id. Rows that repeat an id are
    packed as documents of their own.
    """
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_file)
        first_sequence = TaskContext.get().partitionId() << 32
        for batch in by_text_size(batches, limit=PACKED_BYTES):
            ids, ends = encoder.encode(batch.column(1))
            ids = np.insert(ids, ends[1:], end_id).astype("<u4")
            lengths = np.diff(ends) + 1
            doc, start, length, sequence, offset = np.array(assign(lengths, capacity), dtype=np.int64).T
            at = (np.cumsum(lengths) - lengths)[doc] + start
            data = memoryview(ids).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
            columns = [
                batch.column(0).take(pa.array(doc)),
                pa.array(start),
                pa.array(length),
                pa.array(sums, pa.int64()),
                pa.array(lengths[doc]),
                pa.array(first_sequence + sequence),
                pa.array(offset),
            ]
            if with_ids:
                columns.append(pa.array([ids[a : a + n] for a, n in zip(at, length)], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names + ["ids"] * with_ids)
            first_sequence += int(sequence.max()) + 1

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = ", ".join(f"{n} long" for n in names) + ", ids array<int>" * with_ids
    return texts.mapInArrow(pack, schema)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(documents(spark, tables_dir))
