"""Exact copies, similar documents and repeated strings against brute force over odd rows."""

from __future__ import annotations

import hashlib
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from faultline.llm import exact_dedup, ngram_join, repeat_removal
from faultline.llm.components import connected
from faultline.llm.repeats import maximal_repeats
from tests.llm.rows import documents, odd_texts, prose, rows

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_copies(spark):
    texts = odd_texts()
    groups = {}
    for i, t in texts:
        groups.setdefault((t or "").translate(FOLD), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    docs = documents(spark, texts).withColumn("keep_id", F.lit("clashes")).withColumn("key", F.lit(1))
    assert rows(exact_dedup.find_copies(docs)) == sorted(want, key=repr)


def test_directory_splits_only_full_buckets(spark):
    keys = [(1 << 62) + i for i in range(40)] + [-5, 3]
    entries = spark.createDataFrame([(k,) for k in keys], "key long")
    found = exact_dedup.directory(entries, capacity=2, max_depth=8).collect()
    depths = {r.slot: r.depth for r in found}
    assert depths[64] == 8 and depths[0] < 8 and depths[255] < 8
    whole = exact_dedup.directory(entries, capacity=100, max_depth=8).collect()
    assert {(r.bucket, r.depth) for r in whole} == {(0, 0)}


def jaccard_components(texts, size, percent):
    sets = []
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets.append((i, {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()))
    label = list(range(len(sets)))
    for a, (i, x) in enumerate(sets):
        for b, (j, y) in enumerate(sets[:a]):
            if x and y and None not in (i, j) and 100 * len(x & y) >= percent * len(x | y):
                old, new = label[a], label[b]
                label = [new if k == old else k for k in label]
    low = {}
    for (i, _), k in zip(sets, label):
        low[k] = min(low.get(k, i), i) if i is not None else low.get(k)
    return sorted(((i, len(x), None if i is None else low[k]) for (i, x), k in zip(sets, label)), key=repr)


@pytest.mark.parametrize(("size", "percent", "block_rows"), [(4, 85, 20_000), (5, 80, 20_000), (4, 85, 3)])
def test_similar_documents(spark, monkeypatch, size, percent, block_rows):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(ngram_join, "FEW_ROWS", 8 if block_rows > 3 else 1)
    rng = random.Random(7)
    texts = odd_texts()
    for family in range(4):  # chains of edits, whose ends are linked only through others
        words = prose(100 + family, 70).split()
        for k in range(7):
            words[rng.randrange(len(words))] = f"w{family}{k}"
            texts.append((100 * (family + 1) + k, " ".join(words)))
    got = rows(ngram_join.similar_documents(documents(spark, texts).withColumn("n", F.lit(0)), size, percent))
    assert got == jaccard_components(texts, size, percent)


@pytest.mark.parametrize("block_rows", [256, 3])
def test_every_link_is_counted(spark, monkeypatch, block_rows):
    monkeypatch.setattr(ngram_join, "COUNTED_ROWS", block_rows)
    texts, words = odd_texts(), prose(90, 90).split()
    for k in range(12):  # all but the farthest of these are similar to one another
        words[7 * k] = f"w{k}"
        texts.append((100 + k, " ".join(words)))
    sets = []
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets.append((i, frozenset(tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))) if w else frozenset()))
    documents_ = {s for s in sets if s[1] and s[0] is not None}
    want = [(i, sum(o != (i, x) and 100 * len(x & o[1]) >= 70 * len(x | o[1]) for o in documents_) if (i, x) in documents_ else 0)
            for i, x in sets]
    got = ngram_join.similar_documents(documents(spark, texts), 4, 70, count_links=True)
    assert rows(got.select("doc_id", "n_links")) == sorted(want, key=repr)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 5)], "a long, b long")
    assert {tuple(r) for r in connected(links).collect()} == {(i, 10) for i in range(10, 61)} | {(3, 3), (5, 3)}


def covered(texts, length):
    """(id, bytes, removed, runs, kept) with every string of every text counted."""
    data = [(i, (t or "").encode()) for i, t in texts]
    counts = Counter(b[k:k + length] for _, b in data for k in range(len(b) - length + 1))
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if counts[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        yield i, len(b), sum(gone), runs, bytes(c for c, g in zip(b, gone) if not g)


@pytest.mark.parametrize("most_stretches", [0, 1000])
def test_repeated_strings(spark, most_stretches):
    passage = prose(50, 30)
    texts = odd_texts() + [(20 + k, prose(60 + k, 20 + k) + passage[k:] + prose(80 + k, 15)) for k in range(8)]
    texts += [(40, "ab" * 300), (41, "x" * 99), (42, "x" * 101), (43, "é" * 120)]
    got = repeat_removal.remove_repeats(documents(spark, texts), 100, most_stretches)
    assert sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=repr) == sorted(covered(texts, 100), key=repr)


def test_maximal_repeats_name_all_occurrences():
    found = {(size, tuple(sorted(zip(map(int, parts), map(int, at)))))
             for size, parts, at in maximal_repeats([b"xabcdy", b"zabcdw", b"qabcr"], 3)}
    assert found == {(4, ((0, 1), (1, 1))), (3, ((0, 1), (1, 1), (2, 1)))}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_dedup.find_copies(none).count() == 0
    assert ngram_join.similar_documents(none).count() == 0
    assert repeat_removal.remove_repeats(none).count() == 0


def test_folded_rows_are_not_stored(spark, monkeypatch):
    """They take more room than the texts' other columns, and few of them are multiplied."""
    columns, stored = set(), ngram_join.stored
    monkeypatch.setattr(ngram_join, "stored", lambda df, name: columns.update(df.columns) or stored(df, name))
    got = ngram_join.similar_documents(documents(spark, [(1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l")]))
    assert got.select("component_id").distinct().count() == 2 and "folded" not in columns
