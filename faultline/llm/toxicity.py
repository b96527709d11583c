"""Toxicity scores from a linear classifier that identity terms can't sway.

Training swaps identity terms in the labelled texts ("women" for "men") and penalises any change of the
score, so a group that is often insulted in the training texts doesn't make a neutral mention of it
toxic. Features are the words of a text and the starts of its words, hashed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.storage import by_text
from faultline.llm.wordhash import PUNCTUATION, Words, blocks

# Terms that may stand for one another in a neutral sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("africans", "americans", "europeans", "mexicans"), ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf"), ("old", "young"),
)
FEATURE_BITS = 20
# Starts of words, in bytes; None is the whole word.
PREFIXES = (4, 6, None)
# A feature counts as often as a text has it, up to this: one insult weighs less than three, but a long
# text isn't toxic for its length.
REPEATS = 6
# The classifier is fitted on at most so many labelled texts, chosen by a hash of their id.
TRAINING_ROWS = 8000


@dataclass(frozen=True)
class Classifier:
    """Weights by hashed feature, and the score of a text that has none of them as log-odds."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        odds = np.full(len(texts), self.bias)
        for first, run in blocks(texts):
            rows, ids = features(run)
            known = self.weights[ids] != 0
            pairs, times = np.unique((rows[known] << FEATURE_BITS) | ids[known], return_counts=True)
            weights = self.weights[pairs & ((1 << FEATURE_BITS) - 1)] * np.minimum(times, REPEATS)
            odds[first:first + len(run)] += np.bincount(pairs >> FEATURE_BITS, weights, len(run))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(position of the text, feature) for every word of a block; features may repeat."""
    words = Words([t.lower() for t in texts], PUNCTUATION)
    rows = np.repeat(np.arange(len(texts)), words.counts)
    ids = [(words.hashes(p) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) ^ i for i, p in enumerate(PREFIXES)]
    return np.tile(rows, len(PREFIXES)), np.concatenate(ids)


def swapper(groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS):
    """A function that puts the next term of its group in place of each identity term of a text."""
    following = {a: b for terms in groups for a, b in zip(terms, terms[1:] + terms[:1])}
    pattern = re.compile(r"\b(" + "|".join(sorted(following, key=len, reverse=True)) + r")\b", re.IGNORECASE)
    return lambda text: pattern.sub(lambda m: following[m[0].lower()], text)


def _counted(text: str) -> np.ndarray:
    """The features of a text, each as often as it counts."""
    ids, times = np.unique(features([text.encode("utf-8", "surrogatepass")])[1], return_counts=True)
    return np.repeat(ids, np.minimum(times, REPEATS)).astype(np.int32)


def fit(texts: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, swap_penalty: float = 1.0,
        rows: int = TRAINING_ROWS) -> Classifier:
    """Fit the classifier on ``text`` and ``label`` (0 or 1) of at most ``rows`` rows.

    Rows without a label are left out. Without any labelled row every text scores about 0.1.
    """
    swap = swapper(groups)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, twins = [], []
            for text in batch["text"].to_pylist():
                other = swap(text or "")
                found.append(_counted(text or ""))
                twins.append(_counted(other) if other != text else found[-1][:0])
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(found, pa.list_(pa.int32())), pa.array(twins, pa.list_(pa.int32()))],
                ["label", "found", "twins"])

    sample = texts.filter("label IN (0, 1)").select("text", F.col("label").cast("int").alias("label")).limit(rows)
    table = sample.mapInArrow(featurise, "label int, found array<int>, twins array<int>").toArrow()
    return _solve(table["label"].to_numpy().astype(float), *_flat(table["found"]), *_flat(table["twins"]), swap_penalty)


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) for all values of a list column."""
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), lists.flatten().to_numpy()


def _solve(labels: np.ndarray, rows: np.ndarray, ids: np.ndarray, twin_rows: np.ndarray, twin_ids: np.ndarray,
           swap_penalty: float, sparsity: float = 1e-3, steps: int = 300) -> Classifier:
    """Logistic regression by proximal gradient steps; ``sparsity`` drives useless weights to zero."""
    n, size, toxic = len(labels), 1 << FEATURE_BITS, labels.sum()
    weights = np.zeros(size)
    rate = (toxic + 0.1) / (n + 1.1)
    if not 0 < toxic < n:
        return Classifier(weights, float(np.log(rate / (1 - rate))))
    # Only features that are clearly commoner in toxic texts than in the others can raise a score, whatever
    # the share of toxic texts. Half an occurrence more in the others keeps out features that are merely rare.
    of_toxic = np.bincount(ids, labels[rows], size)
    of_others = np.bincount(ids, minlength=size) - of_toxic
    useful = (of_toxic >= min(4, toxic / 3)) & (of_toxic / toxic > 2 * (of_others + 0.5) / (n - toxic))
    if not useful.any():  # nothing tells toxic texts apart, so all score as without labels
        return Classifier(weights, float(np.log(0.1)))
    column = np.cumsum(useful) - 1

    def kept(r: np.ndarray, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return r[useful[i]], column[i[useful[i]]]
    swapped = np.isin(rows, np.unique(twin_rows))
    (r, c), (ar, ac), (br, bc) = kept(rows, ids), kept(rows[swapped], ids[swapped]), kept(twin_rows, twin_ids)
    # A swap changes the score by the weights of a text's features less those of its twin's.
    dr, dc, sign = np.concatenate([ar, br]), np.concatenate([ac, bc]), np.repeat([1.0, -1.0], [len(ar), len(br)])
    m = int(useful.sum())
    balance = np.where(labels == 1, 0.5 / toxic, 0.5 / (n - toxic))

    def gradient(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        p = 1 / (1 + np.exp(-np.clip(np.bincount(r, w[c], n) + b, -50, 50)))
        error = balance * (p - labels)
        change = np.bincount(dr, sign * w[dc], n)
        return (np.bincount(c, error[r], m) + 2 * swap_penalty / n * np.bincount(dc, sign * change[dr], m), error.sum())

    norm = np.ones(m)
    for _ in range(10):  # the largest curvature, by power iteration
        norm /= np.linalg.norm(norm) or 1.0
        curved = np.bincount(c, (0.25 * balance * np.bincount(r, norm[c], n))[r], m)
        norm = curved + 2 * swap_penalty / n * np.bincount(dc, sign * np.bincount(dr, sign * norm[dc], n)[dr], m)
    pace = 1 / (1.2 * np.linalg.norm(norm) + 0.25)
    w, b, ahead, ahead_b, t = np.zeros(m), -2.0, np.zeros(m), -2.0, 1.0
    for _ in range(steps):
        dw, db = gradient(ahead, ahead_b)
        new = ahead - pace * dw
        new = np.sign(new) * np.maximum(np.abs(new) - pace * sparsity, 0)
        new_b, new_t = ahead_b - pace * db, (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_b = new + (t - 1) / new_t * (new - w), new_b + (t - 1) / new_t * (new_b - b)
        w, b, t = new, new_b, new_t
    weights[useful] = w
    return Classifier(weights, float(b))


def labelled_texts(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` documents that have a label for toxicity.

    ``learn`` says, from ``doc_id``, which labels may be learnt from.
    """
    known = labels.filter("toxic IN (0, 1)").filter(F.lit(True) if learn is None else learn)
    chosen = (known.groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return by_text(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``score`` (0 to 1) to every row, from its whole ``text``; null counts as empty.

    Any other columns are kept; one named ``score`` is replaced. No rows give no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(classifier)
    docs = docs.drop("score")
    schema = docs.select("*", F.lit(0.0).alias("score")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pa.array(model.value.scores(batch["text"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "score"])
    return by_text(docs).mapInArrow(scored, schema)
