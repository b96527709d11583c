"""Find passages of test items in a corpus with a positional inverted index.

The index has a posting (term, document, position) for every word of the corpus that some item uses. To
look an item's passage up, the postings of its rarest word give the places where the passage could
begin. Those are intersected with the postings of its second rarest word, moved by the distance between
the two, and what is left with the postings of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.exact_dedup import fold_case
from faultline.llm.storage import sized, stored

# A word is a run of ASCII digits and letters and of any characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE_WORDS = 10
# A document ends with this term, so its position is the number of words.
END = ""


def words(text: Column) -> Column:
    """A text's words, A-Z lower-cased; null has none."""
    return F.regexp_extract_all(fold_case(text), F.lit(WORD), F.lit(0))


def passages(items: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """Every run of ``size`` words of ``items`` (``item_id``, ``text``), one row for each word.

    An item with fewer words is one passage; one without words has none. Returns ``item_id``,
    ``passage``, ``width`` (its number of words), ``offset`` (of the word in it) and ``term``.
    """
    found = items.select("item_id", F.xxhash64("item_id", "text").alias("item"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - size, F.lit(0)))
    return (found.filter(F.size("w") > 0).select("item_id", "item", "w", F.explode(starts).alias("start"))
            .select("item_id", F.xxhash64("item", "start").alias("passage"),
                    F.least(F.size("w"), F.lit(size)).alias("width"),
                    F.posexplode(F.slice("w", F.col("start") + 1, size)).alias("offset", "term"))
            .distinct())


def _document(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("document")


def build_postings(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (``term``, ``document``, ``position``) of ``docs`` for the terms of ``vocabulary``."""
    end = docs.sparkSession.createDataFrame([(END,)], "term string")
    terms = stored(vocabulary.select("term").union(end).distinct(), "phrase-terms")
    everything = docs.select(_document(docs), F.posexplode(
        F.concat(words(docs["text"]), F.array(F.lit(END)))).alias("position", "term"))
    return stored(everything.join(sized(terms), "term").select("term", "document", "position"), "phrase-postings")


def find_passages(postings: DataFrame, wanted: DataFrame, slop: int = 0) -> DataFrame:
    """Where the ``wanted`` passages occur: ``document``, ``item_id``, ``position`` of every matched word.

    With ``slop`` 0 a passage occurs where all its words follow one another. Otherwise it is a proximity
    match: each word may stand up to ``slop`` places from where the rarest one says that it should.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    by_rarity = Window.partitionBy("passage").orderBy(F.coalesce("n", F.lit(0)), "offset")
    ranked = stored(wanted.join(counts, "term", "left").withColumn("rank", F.row_number().over(by_rarity)).drop("n"),
                    "phrase-passages")
    first = ranked.filter("rank = 1").select("term", "passage", "offset")
    second = ranked.filter("rank = least(2, width)").select("passage", "term", "offset")

    def aligned(places: DataFrame, lists: DataFrame) -> DataFrame:
        """Places whose term has a posting where it should be, moved by its offset."""
        places = places.withColumn("due", F.col("begin") + F.col("offset"))
        if not slop:
            return places.withColumn("position", F.col("due")).join(lists, ["document", "term", "position"])
        return places.join(lists, ["document", "term"]).filter(F.abs(F.col("position") - F.col("due")) <= slop)

    begins = postings.join(sized(first), "term").select(
        "document", "passage", (F.col("position") - F.col("offset")).alias("begin"))
    rare = postings.join(sized(second.select("term").distinct()), "term", "left_semi")
    begins = aligned(begins.join(sized(second), "passage"), rare).select("document", "passage", "begin").distinct()
    begins = stored(begins, "phrase-places")
    own = postings.join(sized(begins.select("document").distinct()), "document", "left_semi")
    matched = aligned(begins.join(sized(ranked), "passage"), own)
    whole = Window.partitionBy("document", "passage", "begin")
    return (matched.withColumn("offsets", F.size(F.collect_set("offset").over(whole)))
            .filter("offsets = width").select("document", "item_id", "position").distinct())


def find_contaminated(docs: DataFrame, items: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """How far each document repeats passages of test items.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``n_hit`` (words inside
    a passage that occurs), ``n_items`` (items with such a passage), ``items_sha256`` (of their ids, sorted as
    strings and joined by commas) and ``contaminated``. Null and empty texts have no words and no hits. Items
    without an id can hit, but aren't counted. Rows that repeat get the same answer; other columns are ignored.
    """
    wanted = stored(passages(items, size), "phrase-wanted")
    postings = build_postings(docs, wanted)
    hits = find_passages(postings, wanted).groupBy("document").agg(
        F.count_distinct("position").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    lengths = postings.filter(F.col("term") == END).groupBy("document").agg(F.max("position").alias("n_words"))
    found = lengths.join(stored(hits, "phrase-hits"), "document", "left")
    items_hit = F.coalesce("items", F.array().cast("array<string>"))
    return docs.select("doc_id", _document(docs)).join(found, "document").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(items_hit).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_hit, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
