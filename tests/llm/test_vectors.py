"""Hard negatives, vector codes and packed sequences against brute force over odd rows (all made up)."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultline.llm import hard_negatives, length_buckets, vector_codes
from tests.llm.rows import documents, odd_texts, rows

SCHEMA = "vec_id long, embedding array<float>, label int, id string, place string, slot string, error string, code string"


def vectors(spark, size, seed=5, length=8):
    """Clustered vectors with copies, ties, missing and unusable values; other columns have names that clash."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(length)] for _ in range(6)]
    found = []
    for i in range(size):
        spread = rng.choice([0.0, 0.05, 0.2])
        found.append((i, [c + rng.gauss(0, spread) for c in rng.choice(centres)], rng.randrange(4)))
    found += [(size, None, 1), (size + 1, [None] * length, 1), (size + 2, [math.nan] * length, 2),
              (size + 3, [math.inf] * length, 3), (size + 4, found[0][1], None), (size + 5, [0.0] * length, 0),
              (size + 6, [0.1] * length, 77), found[3], found[3]]
    return spark.createDataFrame([(*r, "a", "b", "c", "d", "e") for r in found], SCHEMA)


def whole(df, factor):
    """Usable rows as (id, components, label), by id."""
    kept = [r for r in df.collect() if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return sorted((r.vec_id, [math.floor(factor * x) for x in r.embedding], r.label) for r in kept if r.label is not None or factor == 1024)


def mined(df, every, low=50, high=95):
    table = whole(df, 256)
    def dot(a, b):
        return sum(x * y for x, y in zip(a, b))

    found = []
    for anchor, vector, label in {r[0]: r for r in reversed(table)}.values():
        if anchor % every:
            continue
        scored = sorted((-dot(vector, v), i, k) for i, v, k in table if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:3]
            found += [(anchor, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(fits)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(8192, 2048), (37, 5)])
def test_hard_negatives(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks[1])
    df = vectors(spark, 300)
    want = mined(df, 10)
    got = rows(hard_negatives.mine(df, anchors=F.col("vec_id") % 10 == 0))
    assert len(want) > 100 and sorted(got) == want


def test_hard_negatives_of_few_rows(spark):
    df = vectors(spark, 300)
    assert hard_negatives.mine(df.limit(0), anchors=F.lit(True)).collect() == []
    assert hard_negatives.mine(df.filter("vec_id = 3"), anchors=F.lit(True)).collect() == []
    assert rows(hard_negatives.mine(df.filter("vec_id < 3"), anchors=F.lit(True))) == mined(df.filter("vec_id < 3"), 1)


def coded(table, parts, size, rounds):
    """Codes and errors by comparing every part with every entry."""
    length = len(table[0][1]) // parts
    cut = np.array([v for _, v, _ in table]).reshape(len(table), parts, length)
    books = cut[:size].copy()
    for left in reversed(range(rounds + 1)):
        distance = ((cut[:, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=1)
        if left:
            for part in range(parts):
                for entry in set(code[:, part].tolist()):
                    own = cut[code[:, part] == entry, part]
                    books[entry, part] = own.sum(axis=0) // len(own)
    return [(i, bytes(c.tolist()), int(e)) for (i, _, _), c, e in zip(table, code, distance.min(axis=1).sum(axis=1))]


@pytest.mark.parametrize("size,remembered", [(16, 1 << 15), (256, 3)])
def test_vector_codes(spark, monkeypatch, size, remembered):
    monkeypatch.setattr(vector_codes, "REMEMBERED_CELLS", remembered)
    df = vectors(spark, 400).repartition(3)
    kept = vector_codes.whole_vectors(df)
    books = vector_codes.fit(kept, size=size)
    got = vector_codes.encode(kept, books)
    assert got.columns == ["vec_id", "label", "id", "place", "slot", "code", "error"]
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in got.collect()) == sorted(coded(whole(df, 1024), 4, size, 4))


def test_vector_codes_of_no_rows(spark):
    kept = vector_codes.whole_vectors(vectors(spark, 4).filter("vec_id = 5"))
    assert vector_codes.encode(kept, vector_codes.fit(kept)).collect() == []


def test_packed_sequences_are_whole_documents(spark, scratch_dir):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    texts = odd_texts() + [(20, "It's é ́x\x1cy  a b <|endoftext|>\r\n\x85İ ΑΣ don't-stop 12345 " + "x" * 3000),
                           (21, "a\x1cb c\x85d\xa0e\x1f ª²¼ÆßŸ ʰ\u02b9 'll it's IT'S \x00 " + " ".join(f"a{chr(c)}b" for c in range(0x300)))]
    docs = documents(spark, texts).withColumn("tokens", F.lit("clashes")).withColumn("start", F.lit(1))
    pieces = length_buckets.pack(docs, longest=64)
    found = [r.asDict() for r in pieces.collect()]
    want = sorted(((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 1)) for i, t in texts), key=repr)
    by_doc, held = [], {}
    for r in sorted(found, key=lambda r: (repr(r["doc_id"]), r["start"])):
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert len(ids) == r["length"] <= 64 and r["length"].bit_count() == 1
        held.setdefault((r["doc_id"], r["start"]), []).append((ids, r["doc_tokens"]))
    for i, ids in want:  # a repeated row has its pieces again
        at, own = 0, []
        while at < len(ids):
            piece, total = held[i, at].pop()
            assert total == len(ids)
            own += piece
            at += len(piece)
        by_doc.append((i, tuple(own)))
    assert by_doc == want and not any(held.values())
    assert len({r["sequence_id"] for r in found}) == len(found)
    ordered = [r["length"] for r in sorted(found, key=lambda r: r["sequence_id"])]
    assert ordered == sorted(ordered)
    length_buckets.write_buckets(pieces, f"{scratch_dir}/packed")
    again = spark.read.parquet(f"{scratch_dir}/packed")
    assert again.count() == len(found) and again.filter("octet_length(tokens) <> 4 * length").count() == 0


def test_binary_lengths():
    assert length_buckets.binary_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert length_buckets.binary_lengths(2048, 2048) == [2048] and length_buckets.binary_lengths(1, 2048) == [1]
    with pytest.raises(ValueError):
        length_buckets.pack(None, longest=1000)
