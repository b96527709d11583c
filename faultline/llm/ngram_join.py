"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Documents and n-grams form a sparse incidence matrix; the product of the matrix with itself counts the
n-grams that two documents share. Only entries that can decide a link are multiplied:

* Documents with the same set are one row.
* A row keeps a prefix of its n-grams, rarest first, so long that two rows with enough in common always
  share a column there. Common passages come last, and don't fill columns with unrelated rows.
* At first the rows of a column are multiplied with one pivot row only. That joins most copies into
  components, whose members need no more links to one another.
* Then the rows of each column are multiplied block by block across components. A task counts overlaps on
  rows folded to two kilobytes, which can only overstate them, and emits no pair that its sizes rule out. The
  first time, it emits no more pairs than join its rows, as most of them are links. The second time, when
  those links have joined the components, it emits all pairs that are still open.
* Pairs that are left get the exact count from their full rows.
* All links lie within components. To count them, the full rows of each component are multiplied block by
  block, and a task returns numbers of links, not pairs, of which large groups have very many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.components import connected
from faultline.llm.storage import by_text, sized, stored
from faultline.llm.wordhash import WHITE_SPACE, Words, blocks, shingles

# The table of n-gram frequencies has this many counters, whatever the corpus.
COUNTER_BITS = 18
# A row of the matrix is folded to this many bits to bound overlaps.
FOLDED_BITS = 16384
# Rows of a column that one task multiplies with one another.
BLOCK_ROWS = 20_000
# Columns with at most so many rows are multiplied by a plain join, which needs no folded rows.
FEW_ROWS = 8
# Rows of a component in one block when links are counted; a task has two blocks.
COUNTED_ROWS = 512
# N-grams that are multiplied at a time when links are counted.
COUNTED_NGRAMS = 8192


def _sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, sorted."""
    for _, run in blocks(texts):
        words = Words([t.lower() for t in run], WHITE_SPACE)
        hashes, counts = shingles(words.hashes(), words.counts, size)
        for part in np.split(hashes, np.cumsum(counts)[:-1]):
            yield np.unique(part)


def _key(ngrams: np.ndarray) -> int:
    """A 64-bit key of a set."""
    return int((ngrams * (ngrams | np.uint64(1))).sum(dtype=np.uint64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def _by_set(docs: DataFrame, size: int, keep: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``doc_id``, ``key``, ``n`` (n-grams) and the ``ngrams`` that ``keep`` takes of each set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, kept = [], []
            sets = list(_sets(batch["text"].to_pylist(), size))
            for ngrams in sets:
                keys.append(_key(ngrams))
                kept.append(keep(ngrams))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.int64()), pa.array(map(len, sets), pa.int64()), _lists(kept)],
                ["doc_id", "key", "n", "ngrams"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_text(docs).select("doc_id", "text").mapInArrow(
        rows, f"doc_id {kind}, key long, n long, ngrams array<long>")


def _folded(docs: DataFrame, size: int) -> DataFrame:
    """``key`` and the ``folded`` row of each text's set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, folded = [], []
            for ngrams in _sets(batch["text"].to_pylist(), size):
                bits = np.zeros(FOLDED_BITS, bool)
                bits[ngrams % np.uint64(FOLDED_BITS)] = True
                keys.append(_key(ngrams))
                folded.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(folded, pa.binary())], ["key", "folded"])
    return by_text(docs).select("text").mapInArrow(rows, "key long, folded binary")


def ngram_counts(docs: DataFrame, size: int, bits: int = COUNTER_BITS) -> np.ndarray:
    """How often n-grams occur in the whole corpus, by the leading ``bits`` of their hash."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for _, run in blocks(batch["text"].to_pylist()):
                words = Words([t.lower() for t in run], WHITE_SPACE)
                hashes, _ = shingles(words.hashes(), words.counts, size)
                total += np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "n"])
    table = by_text(docs).select("text").mapInArrow(counted, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << bits, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def _enough(percent: int, shared: Column) -> Column:
    """Whether sets of ``n`` and ``other_n`` n-grams that share so many reach the similarity."""
    return 100 * shared >= percent * (F.col("n") + F.col("other_n") - shared)


def _linked(pairs: DataFrame, prefixes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of sets that are similar enough."""
    pairs = stored(pairs.select("a", "b"), "join-pairs")
    row = prefixes.select("key", "n", "ngrams", "doc_id").withColumnRenamed("key", "a")
    other = row.toDF("b", "other_n", "other_ngrams", "other_id").join(sized(pairs.select("b").distinct()), "b", "left_semi")
    # What two prefixes share, and all that could follow in the longer rest, bounds the overlap.
    rest = F.greatest(F.col("n") - F.size("ngrams"), F.col("other_n") - F.size("other_ngrams"))
    possible = F.least(F.size(F.array_intersect("ngrams", "other_ngrams")) + rest, "n", "other_n")
    kept = stored(row.join(sized(pairs), "a").join(other, "b")
                  .filter(_enough(percent, possible)).select("a", "b", "doc_id", "other_id"), "join-candidates")
    ids = stored(kept.select("doc_id").union(kept.select("other_id")).distinct(), "join-ids")
    full = stored(_by_set(docs.join(sized(ids), "doc_id", "left_semi"), size, lambda ngrams: ngrams)
                  .select("key", "n", "ngrams"), "join-rows")
    full_other = full.toDF("b", "other_n", "other_ngrams").join(sized(kept.select("b").distinct()), "b", "left_semi")
    exact = (full.withColumnRenamed("key", "a").join(sized(kept.select("a", "b")), "a").join(full_other, "b")
             .filter(_enough(percent, F.size(F.array_intersect("ngrams", "other_ngrams")))))
    return stored(exact.select("a", "b").distinct(), "join-links")


def _joined(part: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first pairs (``i``, ``j``) that join all parts which pairs connect; ``part`` takes the joined numbers."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while x in root:
            root[x] = x = root.get(root[x], root[x])
        return x
    kept = []
    for at, (a, b) in enumerate(zip(part[i].tolist(), part[j].tolist())):
        a, b = find(a), find(b)
        if a != b:
            root[max(a, b)] = min(a, b)
            kept.append(at)
    if kept:
        numbers, place = np.unique(part, return_inverse=True)
        part[:] = np.array([find(n) for n in numbers.tolist()])[place]
    return i[kept], j[kept]


def _across(columns: DataFrame, percent: int, joining: bool) -> DataFrame:
    """Pairs (``a``, ``b``) in one column but different components that can be similar enough, and an ``ngram`` of them.

    With ``joining``, each column gives only pairs that join its rows in a new way, so fewer than it has rows.
    ``columns`` has ``ngram``, ``block``, ``other_block``, ``key``, ``n``, ``component``, ``own_block`` and
    ``folded``; one task has all rows of a column's pair of blocks.
    """
    def multiplied(rows: pa.Table) -> pa.RecordBatch:
        ngram, key, n, component, own, block, other = (
            rows[c].to_numpy() for c in ("ngram", "key", "n", "component", "own_block", "block", "other_block"))
        folded = np.frombuffer(b"".join(rows["folded"].to_pylist()), np.uint64).reshape(-1, FOLDED_BITS // 64)
        found: dict[tuple[int, int], int] = {}
        columns_found: list[tuple[int, int, int]] = []
        column = np.cumsum(np.any([np.diff(c, prepend=c[0]) != 0 for c in (ngram, block, other)], axis=0))
        part = np.unique(component, return_inverse=True)[1] + column * len(key)  # components by column
        step, ones = 1, np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
        at = np.arange(len(key) - 1)
        while len(at):  # rows and those ``step`` places on, as long as they are in one column
            at = at[at < len(key) - step]
            at = at[column[at] == column[at + step]]
            i, j = at, at + step
            open_ = (part[i] != part[j]) & ((block[i] == other[i]) | (own[i] != own[j]))
            open_ &= 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
            i, j = i[open_], j[open_]
            both = np.bitwise_count(folded[i] & folded[j]).sum(axis=1, dtype=np.int64)
            # A bit that only one row has stands for an n-gram that the other lacks.
            most = np.minimum(n[i] - ones[i] + both, n[j] - ones[j] + both)
            near = 100 * most >= percent * (n[i] + n[j] - most)
            i, j = i[near], j[near]
            if joining:
                i, j = _joined(part, i, j)
            low, high = np.minimum(key[i], key[j]).tolist(), np.maximum(key[i], key[j]).tolist()
            if joining:
                columns_found.extend(zip(ngram[i].tolist(), low, high))
            else:
                found.update(zip(zip(low, high), ngram[i].tolist()))
            step += 1
        rows_found = columns_found or [(n, *pair) for pair, n in found.items()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows_found], pa.int64()) for k in range(3)], ["ngram", "a", "b"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK_ROWS:
                rows = pa.Table.from_batches(held)
                ngram, other = rows["ngram"].to_numpy(), rows["other_block"].to_numpy()
                block = rows["block"].to_numpy()
                last = np.flatnonzero((ngram != ngram[-1]) | (block != block[-1]) | (other != other[-1]))
                if len(last):  # the last column may go on
                    yield multiplied(rows.slice(0, last[-1] + 1))
                    held = rows.slice(last[-1] + 1).to_batches()
        if held:
            yield multiplied(pa.Table.from_batches(held))
    order = ["ngram", "block", "other_block"]
    return columns.repartition(*order).sortWithinPartitions(*order).mapInArrow(pairs, "ngram long, a long, b long")


def _beside(unsettled: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different components in columns of few rows that can be similar enough by their sizes."""
    few = unsettled.join(sizes.filter(F.col("rows") <= FEW_ROWS).select("ngram"), "ngram", "left_semi")
    fellow = few.toDF("ngram", "b", "other_n", "other_component")
    return (few.withColumnRenamed("key", "a").join(fellow, "ngram")
            .filter((F.col("a") < F.col("b")) & (F.col("component") != F.col("other_component")))
            .filter(100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")).select("a", "b"))


def _in_blocks(unsettled: DataFrame, sizes: DataFrame, prefixes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The folded rows of the other columns. One with too many for a task is cut into blocks, and each pair of blocks is a task.

    Only the rows that are multiplied here are folded, from their texts, as folded rows take more room than prefixes.
    """
    sizes = sizes.filter(F.col("rows") > FEW_ROWS).select("ngram", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cut = (unsettled.join(sizes, "ngram").withColumn("own_block", F.pmod(F.xxhash64("key"), "blocks"))
           .withColumn("with", other).withColumn("block", F.least("own_block", "with"))
           .withColumn("other_block", F.greatest("own_block", "with")).drop("with", "blocks"))
    cut = stored(cut, "join-blocks")
    ids = stored(prefixes.select("key", "doc_id").join(sized(cut.select("key").distinct()), "key", "left_semi")
                 .select("doc_id").distinct(), "join-ids")
    # Rows that share an id may have the same text.
    folded = _folded(docs.join(sized(ids), "doc_id", "left_semi"), size).dropDuplicates(["key"])
    return folded.join(sized(cut), "key")


def _comparable(columns: DataFrame, percent: int) -> DataFrame:
    """The rows of each column that have another one of a size that could be similar enough.

    If there is any, the next smaller or the next larger row is one.
    """
    by_size = Window.partitionBy("ngram").orderBy("n", "key")
    near = (100 * F.lag("n").over(by_size) >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.lead("n").over(by_size))
    return columns.withColumn("near", near).filter("near").drop("near")


def _unsettled(columns: DataFrame, known: DataFrame) -> DataFrame:
    """``ngram``, ``key``, ``n`` and ``component`` of the columns whose rows are in several components."""
    placed = columns.join(known.withColumnRenamed("node", "key"), "key", "left").select(
        "ngram", "key", "n", F.coalesce("component", "key").alias("component"))
    several = placed.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return stored(placed.join(several.select("ngram"), "ngram", "left_semi"), "join-unsettled")


def _overlaps(lists: pa.ListArray) -> np.ndarray:
    """How many n-grams each two rows share."""
    lengths = np.diff(lists.offsets.to_numpy())
    _, column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times > 1
    row, kept = np.repeat(np.arange(len(lengths)), lengths), shared[column]
    row, column = row[kept], (np.cumsum(shared) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(lengths), len(lengths)))
    for first in range(0, int(shared.sum()), COUNTED_NGRAMS):
        low, high = np.searchsorted(column, [first, first + COUNTED_NGRAMS])
        part = np.zeros((len(lengths), column[high - 1] - first + 1), np.float32)
        part[row[low:high], column[low:high] - first] = 1
        total += part @ part.T
    return total


def _link_counts(groups: DataFrame, own: DataFrame, prefixes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``key`` and ``n_links``: how many other documents are similar to those with a set."""
    def counted(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.unique(rows["key"].to_numpy(), return_index=True)[1]).combine_chunks()
        n, documents, own_block = (rows[c].to_numpy() for c in ("n", "documents", "own_block"))
        both = _overlaps(rows["ngrams"].chunk(0))
        similar = 100 * both >= percent * (n[:, None] + n - both)
        if rows["block"][0] == rows["other_block"][0]:
            np.fill_diagonal(similar, False)
        else:
            similar &= own_block[:, None] != own_block
        return pa.table({"key": rows["key"], "n_links": pa.array(similar @ documents, pa.int64())})

    documents = stored(own.select("doc_id", "key").distinct().groupBy("key").agg(F.count("*").alias("documents")), "join-documents")
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / COUNTED_ROWS).alias("blocks"))
    placed = stored(groups.withColumnRenamed("node", "key").join(sizes, "component").join(documents, "key"), "join-placed")
    ids = stored(prefixes.select("key", "doc_id").join(sized(placed.select("key")), "key", "left_semi").select("doc_id").distinct(), "join-ids")
    full = _by_set(docs.join(sized(ids), "doc_id", "left_semi"), size, lambda ngrams: ngrams).select("key", "n", "ngrams")
    # Each row goes to the tasks of its block with itself and with every other one.
    cut = (full.join(sized(placed), "key").withColumn("own_block", F.pmod(F.xxhash64("key"), "blocks"))
           .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("block", F.least("own_block", "with")).withColumn("other_block", F.greatest("own_block", "with"))
           .select("component", "block", "other_block", "own_block", "key", "n", "documents", "ngrams"))
    counts = (cut.groupBy("component", "block", "other_block").applyInArrow(counted, "key long, n_links long")
              .groupBy("key").agg(F.sum("n_links").alias("n_links")))
    return documents.join(counts, "key", "left").select(
        "key", (F.col("documents") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, count_links: bool = False) -> DataFrame:
    """Link documents that share at least ``percent`` % of the n-grams that either has.

    Words end at white space, A-Z are lower-cased, and an n-gram has ``size`` words; a text with fewer is one
    n-gram, and a null text or one without words has none and links with nothing. Returns one row per row
    of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    that links lead to. Rows that share an id count as one document. Rows without an id are linked with nothing
    and have no component. Other columns are ignored; no rows give no rows.

    ``count_links`` adds ``n_links``: how many other documents are similar enough, copies included. A
    document whose rows have different sets counts once for each.
    """
    spark = docs.sparkSession
    counts = spark.sparkContext.broadcast(ngram_counts(docs, size))
    shift = np.uint64(64 - COUNTER_BITS)

    def prefix(ngrams: np.ndarray) -> np.ndarray:
        """The rarest n-grams, one more than a set can lack of a similar one's."""
        length = len(ngrams) - (percent * len(ngrams) + 99) // 100 + 1 if len(ngrams) else 0
        order = np.argsort(counts.value[(ngrams >> shift).astype(np.int64)], kind="stable")
        return ngrams[order[:length]]
    members = stored(_by_set(docs, size, prefix), "join-prefixes")
    # One row for each set; a document stands for it.
    own = members.filter("n > 0 AND doc_id IS NOT NULL")
    first = own.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    prefixes = stored(own.join(sized(stored(first, "join-sets")), ["key", "doc_id"]).dropDuplicates(["key"]), "join-sets")
    entries = prefixes.select("key", "n", F.explode("ngrams").alias("ngram"))
    columns = stored(_comparable(entries, percent), "join-columns")

    pivots = columns.groupBy("ngram").agg(F.min("key").alias("pivot"))
    pairs = columns.join(pivots, "ngram").filter("key <> pivot").select(
        F.col("key").alias("a"), F.col("pivot").alias("b")).distinct()
    links = _linked(pairs, prefixes, docs, size, percent)
    unsettled = _unsettled(columns, connected(links))
    # Another pivot for each column, drawn by a hash, joins what the first ones missed.
    drawn = unsettled.groupBy("ngram").agg(F.min(F.struct(F.xxhash64("key", "ngram"), "key", "component", "n")).alias("pivot"))
    again = unsettled.join(drawn, "ngram").filter(F.col("component") != F.col("pivot.component")).filter(
        100 * F.least("n", "pivot.n") >= percent * F.greatest("n", "pivot.n"))
    pairs = again.select(F.least("key", "pivot.key").alias("a"), F.greatest("key", "pivot.key").alias("b")).distinct()
    links = links.union(_linked(stored(pairs, "join-again"), prefixes, docs, size, percent))
    unsettled = _unsettled(columns, connected(links))

    sizes = stored(unsettled.groupBy("ngram").agg(F.count("*").alias("rows")), "join-column-sizes")
    joining = stored(_across(_in_blocks(unsettled, sizes, prefixes, docs, size), percent, joining=True), "join-joining")
    links = links.union(_linked(joining.select("a", "b").distinct(), prefixes, docs, size, percent))
    unsettled = _unsettled(columns, connected(links))
    # A column that gave no pair has none that could be similar enough.
    still = unsettled.join(joining.select("ngram").distinct(), "ngram", "left_semi")
    across = _across(_in_blocks(still, sizes, prefixes, docs, size), percent, joining=False).select("a", "b")
    pairs = across.union(_beside(unsettled, sizes, percent)).distinct()
    groups = connected(links.union(_linked(pairs, prefixes, docs, size, percent)))

    labelled = own.select("doc_id", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "doc_id", "key", F.coalesce("component", "key").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_key = labelled.select("key", "component").distinct().join(smallest, "component").select("key", "component_id")
    result = members.select("doc_id", "key", "n").join(by_key, "key", "left")
    columns = ["doc_id", F.col("n").alias("n_shingles"),
               F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
               .alias("component_id")]
    if count_links:
        result = result.join(stored(_link_counts(groups, own, prefixes, docs, size, percent), "join-counts"), "key", "left")
        linked = (F.col("n") > 0) & F.col("doc_id").isNotNull()
        columns.append(F.when(linked, F.col("n_links")).otherwise(0).alias("n_links"))
    return result.select(*columns)
