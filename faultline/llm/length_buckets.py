"""Pack tokenised documents into training sequences without padding and without mixing documents.

Every document is cut into pieces whose lengths are powers of two: as many of the greatest length as fit, then
the binary digits of the rest. Each piece is a sequence of its own. Sequences of equal length form a bucket, and
a batch taken from one bucket needs no padding.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.storage import by_text

# Words whose ids a task remembers; longer ones are encoded anew each time.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64


class Tokens:
    """The ids of texts by a file of the ``tokenizers`` library that lower-cases and splits words by a pattern.

    Words are encoded one by one, and those met lately are remembered. This gives the same ids as encoding whole
    texts and is several times faster. Strings of control tokens within a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        splitter = json.loads(self._tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]
        pattern = splitter["pattern"]["Regex"].replace(r"\s", r"\t-\r \x85\xa0")
        for kind in "LN":  # the standard library splits twice as fast, but needs the classes spelled out
            members = "".join(c for c in _LATIN if unicodedata.category(c)[0] == kind)
            pattern = pattern.replace(f"[\\p{{{kind}}}]", f"[{members}]").replace(f"\\p{{{kind}}}", members)
        self._words = re.compile(pattern)
        self._known = lru_cache(maxsize=REMEMBERED_WORDS)(self._word)

    def _word(self, word: str) -> bytes:
        """The ids of a word that is normalised already."""
        if not (word.isascii() and word.isprintable()):
            word = self._bytes.pre_tokenize_str(word)[0][0]
        return pack_ids([token.id for token in self._tokenizer.model.tokenize(word)])

    def _latin(self, text: str) -> bytes:
        words = self._words.findall(text.lower())
        if max(map(len, words), default=0) <= LONGEST_REMEMBERED:
            return b"".join(map(self._known, words))
        return b"".join(self._known(w) if len(w) <= LONGEST_REMEMBERED else self._word(w) for w in words)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers; null and the empty text have none."""
        if not text:
            return b""
        if not _BEYOND_LATIN.search(text):
            return self._latin(text)
        # Letters of other scripts may be joined or reordered first, which the library does. Words don't span spaces.
        return b"".join(pack_ids(self._tokenizer.encode(part, add_special_tokens=False).ids) if _BEYOND_LATIN.search(part)
                        else self._latin(part) for part in _SPACES.split(text))


# Characters that have one form and one lower case, whatever the library.
_LATIN = "".join(map(chr, range(0x180)))
_BEYOND_LATIN = re.compile(f"[^{_LATIN[0]}-{_LATIN[-1]}]")
_SPACES = re.compile("[ \\n]+")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two up to ``longest``, itself one, that add up to ``total``; the greatest come first."""
    rest = total % longest
    return [longest] * (total // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: str | None = None, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document, which is also a whole training sequence.

    Returns ``doc_id``, ``start`` (the document's tokens before the piece), ``length`` (a power of two, at most
    ``longest``), ``tokens`` (the ids as little-endian unsigned 32-bit integers), ``doc_tokens`` and
    ``sequence_id``. The ids of sequences of equal length are neighbours, longer ones come later.

    Every document ends with ``end_id``, so a null or empty text gives one piece of one token. Repeated rows
    are packed once each, other columns are ignored, and no rows give no rows. The tokenizer is, unless named,
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the greatest length must be a power of two, not {longest}")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            row, start, length, total, held = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                ids = tokens.encode(text.as_py()) + pack_ids([end_id])
                at, count = 0, len(ids) // 4
                for size in binary_lengths(count, longest):
                    row.append(i)
                    start.append(at)
                    length.append(size)
                    total.append(count)
                    held.append(ids[4 * at:4 * (at + size)])
                    at += size
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(held, pa.binary()), pa.array(total, pa.int64())],
                ["doc_id", "start", "length", "tokens", "doc_tokens"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = by_text(docs).select("doc_id", "text").mapInArrow(
        packed, f"doc_id {kind}, start long, length long, tokens binary, doc_tokens long")
    # The bucket takes the leading digits of the id, and the number of the row in the whole table the others.
    bucket = F.shiftleft(F.log2(F.col("length").cast("double")).cast("long"), 56)
    return pieces.withColumn("sequence_id", bucket + F.monotonically_increasing_id())


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet with a folder for each length, from which batches can be taken."""
    pieces.write.partitionBy("length").parquet(path)
