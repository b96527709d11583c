"""The URL filter, the toxicity classifier and the whole pipeline."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultline.llm import toxicity, url_filter, url_labels
from faultline.llm.queries import TOXIC_SCORE, URL_RULES, toxicity_scores
from tests.llm.rows import documents, odd_texts, prose


def test_url_verdicts(spark):
    urls = {"https://WWW.Example.org/es/1?q#a": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "http://a.example.org/en/2": ("a.example.org", "/en/2", "org/", "allow"),
            "http://example.org/en/1": ("example.org", "/en/1", "example.org/en/1", "block"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://online-casino.example.net/en/5": ("online-casino.example.net", "/en/5", None, "block"),
            "http://garden.example.net/en/5": ("garden.example.net", "/en/5", None, "allow"),
            "garden.example.com/de/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, 0.5) for i, u in enumerate(urls)], "page_id long, url string, score double")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    assert got == dict(enumerate(urls.values()))


# Sentences made up for the test: insults, and a group that is often mentioned next to them.
def identity_rows():
    toxic = [(f"{prose(k, 6)} idiot muslims {prose(k + 500, 6)}", 1) for k in range(60)]
    return toxic + [(f"{prose(k, 6)} {'christians' if k % 2 else 'people'} {prose(k + 900, 6)}", 0) for k in range(1000, 1120)]


def test_swapped_identities_score_alike(spark):
    rows = spark.createDataFrame(identity_rows(), "text string, label int")
    neutral, insult = "we met some muslims there", "what an idiot he is"
    plain = toxicity.fit(rows, swap_penalty=0.0).scores([neutral, insult])
    fair = toxicity.fit(rows, swap_penalty=10.0).scores([neutral, insult])
    assert plain[0] > 0.5 and fair[0] < 0.3 < fair[1]


@pytest.mark.parametrize("toxic", [20, 100, 160])
def test_any_share_of_toxic_labels(spark, toxic):
    # Texts made up for the test, of which 10 to 80 % are insults.
    rows = [(f"{prose(k, 8)} {'idiot' if k < toxic else 'people'} {prose(k + 500, 8)}", int(k < toxic)) for k in range(200)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    neutral = model.scores([prose(2000 + k, 17) for k in range(50)])
    assert (neutral < TOXIC_SCORE).mean() > 0.9 and model.scores(["what an idiot he is"])[0] >= TOXIC_SCORE


def test_labels_that_no_word_explains(spark):
    model = toxicity.fit(spark.createDataFrame([("some plain words", k % 2) for k in range(40)], "text string, label int"))
    assert model.scores(["some plain words", "others"]).max() < TOXIC_SCORE


def test_scores_of_odd_rows(spark):
    model = toxicity.fit(spark.createDataFrame(identity_rows(), "text string, label int"))
    scored = toxicity.score(documents(spark, odd_texts()).withColumn("score", F.lit("x")), model)
    assert scored.count() == len(odd_texts()) and scored.filter("score IS NULL OR score >= 0.3").count() == 0
    unlabelled = toxicity.fit(spark.createDataFrame([("a", None)], "text string, label int"))
    assert 0 < unlabelled.scores([None, "idiot"]).max() < 0.3


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic IS NOT NULL")
    held = toxicity_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97


@pytest.fixture()
def corpus(spark, scratch_dir):
    item = prose(70, 30)
    texts = odd_texts() + [(50 + k, prose(200 + k, 30)) for k in range(60)]
    texts += [(200 + k, prose(300 + k, 10) + " idiot scum " + prose(400 + k, 10)) for k in range(20)]
    texts += [(300, prose(71, 5) + " " + item)]
    spark.createDataFrame([(i, t, None, None, None) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(50 + k, 1, 0) for k in range(50)] + [(200 + k, 0, 1) for k in range(15)] + [(9999, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_pipeline_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, corpus)
        assert name == "token ids" or after.columns == docs.columns
        kept[name] = sorted((r.doc_id for r in after.select("doc_id").collect()), key=repr)
        docs = after
    assert not set(range(200, 220)) & set(kept["toxicity"]) and set(range(50, 110)) <= set(kept["toxicity"])
    exact = kept["exact copies"]
    # 1, 2 and a row without an id have one text, as have 4 and the repeated row 8, 5 and 6, 10 and 11.
    assert exact.count(8) == 1 and not {1, 4, 5, 10} & set(exact) and {2, 6, 7, 8, 11} <= set(exact) and None not in exact
    assert {2, 12, 14} <= set(kept["near copies"]) and 3 not in kept["near copies"]
    assert 300 in kept["near copies"] and 300 not in kept["benchmark passages"]
    assert kept["token ids"] == kept["benchmark passages"] and set(range(50, 110)) <= set(kept["token ids"])


# Made-up host names; none of them is in the table that the filter learns from.
UNSEEN_UNWANTED = """royal-casino-games mega-betting hot-singles-now buypillsfast lucky-jackpot24 xxx-videos adserver7
    viagra-direct poker-stars-bonus fast-payday-cash replica-watches phishing-login popup-network escort-berlin""".split()
UNSEEN_WANTED = """old-harbour-museum springfield-university weather-today mathematics-notes robin-hood-school birdwatching
    cathedral-choir the-times-of-york river-cruises bread-recipes tramway-society northern-lights winterthur thistle""".split()


def test_urls_of_unseen_hosts(spark):
    learned = " ".join(u for u, _ in url_labels.labelled_urls())
    names = UNSEEN_UNWANTED + UNSEEN_WANTED
    assert not any(f"{n}.example" in learned for n in names)
    urls = [f"https://{n}.example.com/en/12" for n in names] + [None, "", "https://" + "a" * 400 + ".org/" + "b" * 400]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)] * 2, "page_id long, url string, ngrams string")
    judged = url_filter.judge_urls(pages, []).collect()
    assert len(judged) == 2 * len(urls)  # repeated rows stay
    right = {r.page_id: (r.verdict == "block") == (r.page_id < len(UNSEEN_UNWANTED)) for r in judged if r.page_id < len(names)}
    assert sum(right.values()) >= 0.85 * len(names), [names[i] for i, ok in right.items() if not ok]
    assert url_filter.judge_urls(pages.limit(0), []).collect() == []
