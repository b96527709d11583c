"""Remove every long string that occurs more than once in a corpus.

One suffix array over the whole corpus would need all of it in one place, so the corpus is cut into many
small ones that can't miss a repeat:

1. Each string of ``length`` bytes has an anchor: the 50 bytes in it whose hash is smallest. Equal strings
   have equal anchors, so only anchors that occur twice or more matter. Neighbouring strings share their
   anchor; together they are a stretch.
2. Stretches with equal bytes are repeats as a whole. The different stretches around one anchor go to one
   task, whose suffix array finds the maximal repeats among them.
3. Anchors with very many different stretches, as at the edge of a passage that countless documents quote,
   are settled by counting hashes of their strings instead, which needs no group in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.repeats import maximal_repeats
from faultline.llm.storage import BROADCAST_ROWS, by_text, sized, stored
from faultline.llm.wordhash import blocks, mixed, powers, running_hash

ANCHOR_BYTES = 50
# Bytes that one suffix array covers.
ARRAY_BYTES = 1 << 20
# An anchor with more different stretches than this is settled by counting.
MOST_STRETCHES = 20_000
_PLACE = np.uint64((1 << 32) - 1)


def _text_key(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"], F.lit(""))).alias("document")


def _smallest(hashes: np.ndarray, span: int) -> np.ndarray:
    """The place of the smallest hash among each ``span`` neighbours, the first of equal ones."""
    low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < span:
        low = np.minimum(low[:width - span], low[span - width:])
    return (low & _PLACE).astype(np.int64)


def _stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, first byte, bytes, anchor, content) of every stretch of a block of texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    total, inverse = running_hash(data), powers(len(data))[1]
    size = min(ANCHOR_BYTES, length)
    hashes = mixed((total[size:] - total[:-size]) * inverse[:len(data) - size + 1])
    anchors = _smallest(hashes, length - size + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(anchors)]
    first = np.flatnonzero(np.arange(len(anchors)) + length <= bounds[1:][owner])
    anchors, owner = anchors[first], owner[first]
    new = np.flatnonzero(np.diff(anchors, prepend=-1) | np.diff(owner, prepend=-1))
    last = np.append(new[1:], len(first)) - 1
    low, high, anchors = first[new], first[last] + length, anchors[new]
    content = mixed((total[high] - total[low]) * inverse[low] + (anchors - low).astype(np.uint64))
    return (owner[new], low - bounds[owner[new]], high - low, hashes[anchors].view(np.int64), content.view(np.int64))


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """``document``, ``begin``, ``size``, ``anchor`` and ``content`` of all stretches of ``docs``."""
    names = ["document", "begin", "size", "anchor", "content"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["document"].to_numpy()
            for start, run in blocks(batch["text"].to_pylist()):
                owner, begin, size, anchor, content = _stretches(run, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[start + owner]), pa.array(begin.astype(np.int32)), pa.array(size.astype(np.int32)),
                     pa.array(anchor), pa.array(content)], names)
    return by_text(docs).select(_text_key(docs), "text").mapInArrow(
        found, "document long, begin int, size int, anchor long, content long")


def _contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``anchor``, ``content`` and ``bytes`` of the ``wanted`` stretches."""
    by_text = wanted.groupBy("document").agg(F.collect_list(F.struct("begin", "size", "anchor", "content")).alias("wanted"))
    by_text = F.broadcast(by_text) if wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else by_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a text give the same stretches
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                rows = []
                for text, places in zip(part["text"].to_pylist(), part["wanted"].to_pylist()):
                    data = text.encode("utf-8", "surrogatepass")
                    for p in places:
                        if p["content"] not in seen:
                            seen.add(p["content"])
                            rows.append((p["anchor"], p["content"], data[p["begin"]:p["begin"] + p["size"]]))
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                    ["anchor", "content", "bytes"])
    return docs.select(_text_key(docs), "text").join(by_text, "document").select("text", "wanted").mapInArrow(
        cut, "anchor long, content long, bytes binary")


_SPANS = "content long, low int, high int"


def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["content", "low", "high"])


def _by_suffix_array(stretches: DataFrame, length: int) -> DataFrame:
    """Which bytes of each stretch repeat in another one with the same anchor."""
    def repeated(contents: dict[int, bytes]) -> pa.RecordBatch:
        keys, parts = list(contents), list(contents.values())
        firsts = np.cumsum([0, *(len(p) + 1 for p in parts)])
        depth = np.zeros(firsts[-1] + 1, np.int64)  # how many repeats cover each byte
        for size, owners, places in maximal_repeats(parts, length):
            np.add.at(depth, firsts[owners] + places, 1)
            np.add.at(depth, firsts[owners] + places + size, -1)
        edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
        low, high = edges[0::2], edges[1::2]
        owner = np.searchsorted(firsts, low, "right") - 1
        return _spans([(keys[o], a, b) for o, a, b in zip(
            owner.tolist(), (low - firsts[owner]).tolist(), (high - firsts[owner]).tolist())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, bytes] = {}
        total, before = 0, None
        for batch in batches:
            for anchor, content, data in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "bytes"))):
                if anchor != before and total >= ARRAY_BYTES:
                    yield repeated(held)
                    held, total = {}, 0
                total += len(data) if content not in held else 0
                held[content], before = data, anchor
        if held:
            yield repeated(held)
    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(found, _SPANS)


def _by_counting(stretches: DataFrame, length: int) -> DataFrame:
    """The same for any number of stretches: strings of ``length`` bytes with equal hashes are repeats."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, data in zip(batch["content"].to_pylist(), batch["bytes"].to_pylist()):
                data = np.frombuffer(data, np.uint8)
                total, inverse = running_hash(data), powers(len(data))[1]
                hashes = mixed((total[length:] - total[:-length]) * inverse[:len(data) - length + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), content)), pa.array(np.arange(len(hashes), dtype=np.int32)),
                     pa.array(hashes.view(np.int64))], ["content", "low", "string"])
    every = stored(stretches.mapInArrow(strings, "content long, low int, string long").distinct(), "repeat-strings")
    again = every.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    return every.join(again, "string").select("content", "low", (F.col("low") + length).alias("high"))


def repeated_spans(docs: DataFrame, length: int = 200, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """``document`` (a hash of the text), ``low`` and ``high`` of every run of bytes that repeats elsewhere."""
    stretches = stored(find_stretches(docs, length), "repeat-stretches")
    again = stored(stretches.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "repeat-anchors")
    shared = stored(stretches.join(sized(again), "anchor"), "repeat-shared")
    kinds = stored(shared.groupBy("anchor", "content", "size").agg(
        F.count("*").alias("n"), F.min(F.struct("document", "begin")).alias("at")), "repeat-kinds")
    whole = kinds.filter("n > 1").select("content", F.lit(0).alias("low"), F.col("size").alias("high"))
    mixed_anchors = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "repeat-mixed")
    wanted = stored(kinds.join(sized(mixed_anchors), "anchor")
                    .select("anchor", "content", "size", "at.document", "at.begin", "kinds"), "repeat-wanted")
    spans = whole
    for chosen, method in ((wanted.filter(F.col("kinds") <= most_stretches), _by_suffix_array),
                           (wanted.filter(F.col("kinds") > most_stretches), _by_counting)):
        if chosen.limit(1).count():
            spans = spans.union(stored(method(_contents(docs, chosen), length), "repeat-found"))
    placed = shared.select("document", "begin", "content").distinct().join(spans, "content").select(
        "document", (F.col("begin") + F.col("low")).alias("low"), (F.col("begin") + F.col("high")).alias("high"))
    return _merged(placed)


def _merged(spans: DataFrame) -> DataFrame:
    """Spans that overlap or touch, put together."""
    earlier = Window.partitionBy("document").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    ordered = Window.partitionBy("document").orderBy("low", "high")
    gap = F.col("low") > F.coalesce(F.max("high").over(earlier), F.lit(-1))
    return (spans.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(ordered))
            .groupBy("document", "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .select("document", "low", "high"))


def remove_repeats(docs: DataFrame, length: int = 200, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; a null text is empty. Strings never cross from one row to the next, may overlap,
    and are judged before anything is removed, so a passage goes everywhere and not just from its later
    places; rows that repeat are repeats of one another. Returns one row per row of ``docs``: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept`` (the bytes left). Other columns are ignored.
    """
    spans = stored(repeated_spans(docs, length, most_stretches), "repeat-spans")
    by_text = spans.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans"))
    by_text = F.broadcast(by_text) if spans.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else by_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                rows = []
                for text, places in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
                    data, kept, at = (text or "").encode("utf-8", "surrogatepass"), [], 0
                    for place in places or ():
                        kept.append(data[at:place["low"]])
                        at = place["high"]
                    left = b"".join([*kept, data[at:]])
                    rows.append((len(data), len(data) - len(left), len(places or ()), left))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.binary(),)))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", _text_key(docs), "text").join(by_text, "document", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
