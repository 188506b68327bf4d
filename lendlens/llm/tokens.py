"""Token ids of whole texts, from a ``tokenizers`` vocabulary file.

A byte-level BPE splits a text into pieces before it merges anything, so equal
pieces always give equal ids. ``TokenEncoder`` cuts texts at places where the
split pattern always cuts (around words), encodes each distinct piece once
with the tokenizer and puts the ids of a text together from those of its
pieces. The ids are those of encoding each text whole.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces kept between batches of one Python worker (about 200 bytes each).
CACHED_PIECES = 700_000


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes batches of texts with one byte-level BPE tokenizer file."""

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._byte_letters = _byte_letters()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._limit = cached_pieces
        self._ids: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece; a single word goes straight to the merge model."""
        if piece.isalpha() or (piece[:1] == " " and piece[1:].isalpha()):
            if piece.isascii():
                word = piece.replace(" ", "Ġ")
            else:
                word = piece.encode().decode("latin-1").translate(self._byte_letters)
            return array("I", [t.id for t in self._model.tokenize(word)]).tobytes()
        return self._whole(piece)

    def pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All pieces of the texts in order, and where each text starts and ends in them.

        A null text has no pieces, like an empty one. Special tokens written in
        a text are read as the tokenizer reads them; such texts stay whole.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if not len(texts) or ends[0] == ends[-1]:
            return pa.array([], pa.string()).dictionary_encode(), np.zeros(len(texts) + 1, dtype=np.int64)
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        cuts = _cuts(data, ends)
        for special in self._special:
            for row in np.flatnonzero(pc.match_substring(texts, special).to_numpy(zero_copy_only=False)):
                cuts[ends[row] : ends[row + 1]] = False
        cuts[ends[:-1][ends[:-1] < len(data)]] = True
        starts = np.append(np.flatnonzero(cuts), len(data))
        found = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return pc.dictionary_encode(found), np.searchsorted(starts, ends)

    def _known(self, pieces: pa.Array) -> list[bytes]:
        if len(self._ids) > self._limit:
            self._ids.clear()
        known, found = self._ids, []
        for piece in pieces.to_pylist():
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = self._piece(piece)
            found.append(ids)
        return found

    def piece_lengths(self, pieces: pa.Array) -> np.ndarray:
        """Number of ids of each piece."""
        found = self._known(pieces.cast(pa.string()))
        return np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text starts and ends in them."""
        coded, first = self.pieces(texts)
        if not len(coded):
            return np.zeros(0, dtype="<u4"), first
        ids = pa.array(self._known(coded.dictionary), type=pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset : ids.offset + len(ids) + 1] // 4
        return np.frombuffer(ids.buffers()[2], dtype="<u4")[: ends[-1]], ends[first]


_LETTER, _SPACE, _BREAK, _MARK, _OTHER = 1, 2, 4, 8, 16
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[0x00:0x80] = _MARK
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[0x20] = _SPACE
_KIND[[*range(0x09, 0x0E), *range(0x1C, 0x20)]] = _BREAK


def _cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where UTF-8 texts, joined end to end, can be cut without changing their pieces.

    That is before a space that a letter follows, after a run of letters that
    an ASCII non-letter ends, and between a single line break and a letter.
    Only ASCII letters and the Latin letters U+00C0 to U+00FF count here;
    other text just gives longer pieces. Neighbouring texts do not matter.
    """
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    letter = kind == _LETTER
    cuts = np.zeros(len(data), dtype=bool)
    starts = ends[ends < len(data)]
    letter_next, one_break = np.append(letter[1:], False), np.append(True, (kind == _MARK) | letter)
    letter_next[starts - 1], one_break[starts] = False, True
    cuts[:-1] = (kind[:-1] == _SPACE) & letter_next[:-1]
    cuts[1:] |= letter[:-1] & (kind[1:] < _OTHER) & ~letter[1:]
    cuts[1:] |= letter[1:] & (kind[:-1] == _BREAK) & one_break[:-2]
    return cuts


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(0x100 + i) for i, b in enumerate(others)}
