"""Corpus operators against brute-force versions and exact round trips, on small odd tables."""

import hashlib
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlens.llm import (
    contamination,
    fingerprints,
    near_duplicates,
    packed_ids,
    packing,
    repeated_lines,
    sharding,
    token_counts,
    token_store,
)
from lendlens.llm.components import connected_components
from lendlens.llm.tokens import TokenEncoder, default_tokenizer_file

WORDS = "the of and ship harbour Élan ведро naïve don't 42 x1".split()
SCHEMA = "doc_id long, text string, shard string, row_key long, n_tokens string, removed_lines int, component_id int"


def _text(rng, words):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", ". ", "  "]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty and very long texts, repeats, and columns named like the results."""
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n", "one", "Ends <|endoftext|> here", _text(rng, 20_000)]
    texts += [_text(rng, rng.randint(1, 300)) for _ in range(40)]
    texts += texts[10:16]
    return spark.createDataFrame([(i, t, "s", 0, "n", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}


def _crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_pieces_give_the_ids_of_whole_texts():
    rng = random.Random(2)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "'s", "'", "1", ".", "<|endoftext|>", "ж", "漢", "́", "😀", " x", "\r\n", "_", "\xa0", "\x85", "\x1c"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000)]
    values, ends = TokenEncoder(default_tokenizer_file()).encode(pa.array(odd))
    whole = Tokenizer.from_file(default_tokenizer_file()).encode_batch(odd, add_special_tokens=False)
    assert all(values[a:b].tolist() == w.ids for a, b, w in zip(ends, ends[1:], whole))


def test_pieces_do_not_depend_on_neighbouring_texts():
    rng = random.Random(5)
    encoder, seen = TokenEncoder(default_tokenizer_file()), {}
    for _ in range(300):
        texts = ["".join(rng.choices(["a", "the", " ", "\n", ".", "é", "ведро", "'s"], k=rng.randint(0, 6))) for _ in range(6)]
        coded, first = encoder.pieces(pa.array(texts))
        pieces = coded.to_pylist()
        assert all(seen.setdefault(t, pieces[a:b]) == pieces[a:b] for t, a, b in zip(texts, first, first[1:]))


@pytest.mark.parametrize("at_hand", [0, 5, token_counts.AT_HAND])
def test_token_counts(docs, texts, ids, at_hand):
    """With all, some and none of the pre-tokens' lengths at hand; rows that repeat an id, or have none, stay apart."""
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") > 20, F.col("doc_id")))
    rows = token_counts.token_counts(docs.unionByName(unnamed), limit=100, at_hand=at_hand).collect()
    want = [(i, len(t.encode()), len(ids[i]) - 1, len(ids[i]) > 101) for i, t in texts.items()]
    want += [(i if i > 20 else None, *rest) for i, *rest in want]
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)
    assert token_counts.token_counts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("top", [1, 2, 300, 50_257, 2**32])
def test_packed_ids_round_trip(top):
    rng = np.random.default_rng(3)
    for count in (0, 1, 127, 128, 129, 5000):
        ids = rng.integers(0, top, count, dtype=np.uint64).astype(np.uint32)
        ids[rng.random(count) < 0.02] = 2**32 - 1
        data = packed_ids.encode(ids)
        assert np.array_equal(packed_ids.decode(data), ids)
        assert np.array_equal(packed_ids.decode(data, 100, 300), ids[100:300])


def test_token_store_round_trip(spark, docs, ids, tmp_path):
    token_store.write_token_store(docs, f"{tmp_path}/store")
    start, want = 0, []
    for i in sorted(ids):
        want.append((i, start, len(ids[i]), _crc(ids[i])))
        start += len(ids[i])
    assert sorted(map(tuple, token_store.stored_documents(spark, f"{tmp_path}/store").collect())) == want


def test_packing_covers_every_token_once(docs, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, capacity=256, with_ids=True).collect():
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length] and r.ids_crc32 == _crc(r.ids) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans, size in [(pieces[i], len(x)) for i, x in ids.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == size if size else end <= 256
    assert len(sequences) <= sum(map(len, ids.values())) / 256 + 3  # one with padding per partition


def test_packing_balances_cost():
    pieces = packing.assign(np.array([100] * 40 + [10] * 400), capacity=1000)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in pieces:
        cost[sequence] += packing.attention_cost(length)
    assert len(cost) == 8 and max(cost.values()) < 1.05 * min(cost.values())


def test_packing_cuts_only_what_no_sequence_has_room_for():
    lengths = np.random.default_rng(8).integers(1, 1000, 3000)
    free, left = defaultdict(lambda: 1000), dict(enumerate(lengths.tolist()))
    pieces = packing.assign(lengths, capacity=1000)
    for _, _, _, sequence, _ in pieces:
        free[sequence] = 1000
    for doc, _, length, sequence, _ in pieces:
        assert length == left[doc] or max(free.values()) < left[doc]
        free[sequence] -= length
        left[doc] -= length
    assert not any(left.values()) and min(free.values()) >= 0


def test_fingerprints(docs, texts):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert len(rows) == len(texts)
    by_text = defaultdict(set)
    for i, text in texts.items():
        following, quarter = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        by_text[text].add(rows[i].fingerprint)
        if len(text) > 500:
            assert rows[i].near_edited > 0.6
    assert all(len(f) == 1 for f in by_text.values())


def test_fingerprints_survive_a_shift():
    text = _text(random.Random(4), 2000).encode()
    whole, shifted = fingerprints.chunk_sets([text, b"some words put in front " + text])
    assert fingerprints.containment(whole, shifted) > 0.97
    assert fingerprints.containment({}, {}) == 1 and fingerprints.containment(whole, {}) == 0


def test_shards_are_gapless_and_only_new_ones_take_rows(docs, texts):
    rows = sharding.shard_documents(docs, shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4) and r.size == len(texts[r.doc_id].encode()) + 1
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    keys = np.arange(100_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    old, new = sharding.jump_hash(keys, 16), sharding.jump_hash(keys, 17)
    assert set(new[old != new]) == {16} and 0.05 < (old != new).mean() < 0.07
    assert np.bincount(old).min() > 5500


def _longest_runs(docs, least):
    """Lines to delete, by comparing every line with every earlier copy of it."""
    lines = [(t or "").split("\n") for _, t in docs]
    count = lambda l: l.count(" ") + 1 if l.strip(" ") else 0
    seen, gone = defaultdict(list), defaultdict(set)
    for i, own in enumerate(lines):
        for p, line in enumerate(own):
            for j, q in seen[line]:
                k = 0
                while p + k < len(own) and q + k < len(lines[j]) and own[p + k] == lines[j][q + k]:
                    k += 1
                if sum(map(count, own[p : p + k])) >= least:
                    gone[i].update(range(p, p + k))
            seen[line].append((i, p))
    return {d: ("\n".join(l for p, l in enumerate(lines[i]) if p not in gone[i]), len(gone[i])) for i, (d, _) in enumerate(docs)}


@pytest.mark.parametrize("least", [3, 6])
def test_repeated_runs_match_brute_force(spark, least):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choices(["a", "b c", "", "d e f", "g", " "], k=rng.randint(1, 25)))) for i in range(40)]
    rows.append((40, "a\n" * 60 + "a"))
    want = _longest_runs(rows, least)
    frame = spark.createDataFrame([(*r, "x") for r in rows + [(41, None)]], "doc_id long, text string, removed_lines string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in repeated_lines.delete_repeated_runs(frame, least).collect()}
    assert got == want | {41: (None, 0)} and sum(n for _, n in want.values()) > 100


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    rows = [(0, None), (1, " "), (2, "two words"), (3, "Two  WORDS")]
    for group in range(12):
        base = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice([6, 12, 60, 150]))]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"n{rng.randint(0, 99)}"
            rows.append((len(rows), " ".join(copy)))
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(frame).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    kept = near_duplicates.drop_near_duplicates(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {i for i in sets if find(i) == i}


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "one text of some words"), (2, "One text of  some words"), (3, "quite another text than that"), (4, ""), (5, "")]
    rows = rows * 2 + [(None, "no id but these words here")] * 3 + [(None, "one text of some words"), (3, "the same id with other words")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(map(tuple, near_duplicates.drop_near_duplicates(frame).collect()), key=str)
    assert kept == sorted([rows[0], *rows[2:5], rows[10], rows[-1]], key=str)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_contamination_matches_brute_force(spark):
    rng = random.Random(7)
    draw = lambda n: " ".join(rng.choice("Alpha beta, gamma; delta épée x9 of the to".split()) for _ in range(n))
    items = [(str(i), draw(rng.choice([3, 13, 20, 40]))) for i in range(15)] + [("n", None), ("e", " .,")]
    rows = [(0, None, 1), (1, "", 1)]
    for i in range(2, 50):
        text = draw(rng.randint(1, 200))
        rows.append((i, text + " " + rng.choice(items[:15])[1].upper() + " " + draw(30) if i % 3 == 0 else text, 1))
    windows = {(i, w) for i, t in items for w in contamination.windows(contamination.words(t))}
    want = {}
    for i, text, _ in rows:
        words, hit, found = contamination.words(text), set(), set()
        for item, window in windows:
            for p in range(len(words) - len(window) + 1):
                if tuple(words[p : p + len(window)]) == window:
                    hit.update(range(p, p + len(window)))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[i] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: tuple(r)[2:] for r in contamination.find_contamination(frame, benchmark).collect()}
    assert got == want and any(w[4] for w in want.values())
    kept = contamination.drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[4]}


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.where(F.lit(False))
    benchmark = spark.createDataFrame([("1", "some words")], "item_id string, text string")
    for result in (
        token_counts.token_counts(none),
        packing.pack_documents(none),
        fingerprints.fingerprint_documents(none),
        sharding.shard_documents(none),
        repeated_lines.delete_repeated_runs(none),
        near_duplicates.near_duplicates(none),
        contamination.find_contamination(none, benchmark),
        contamination.find_contamination(none, benchmark.where("false")),
    ):
        assert result.count() == 0
