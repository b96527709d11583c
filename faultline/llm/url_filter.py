"""Allow or block URLs: listed rules first, then a logistic regression on character n-grams."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm.exact_dedup import fold_case
from faultline.llm.url_labels import labelled_urls

NGRAM_SIZES = (3, 4, 5)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or a URL without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return fold_case(host), path


def character_ngrams(text: Column, mark: str) -> Column:
    """All n-grams of a text, each with a mark that says where it is from; digits count alike."""
    chars = F.split(F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$")), "")

    def ngrams(n: int) -> Column:
        return F.transform(chars, lambda c, i: F.concat(
            F.lit(mark), c, *[F.coalesce(F.get(chars, i + k), F.lit("")) for k in range(1, n)]))
    return F.concat(*[ngrams(n) for n in NGRAM_SIZES])


def with_ngrams(df: DataFrame) -> DataFrame:
    """Add the column ``ngrams`` to rows with ``host`` and ``path``."""
    return df.withColumn("ngrams", F.concat(character_ngrams(F.col("host"), "h:"),
                                            character_ngrams(F.col("path"), "p:")))


def train(spark: SparkSession, labelled: list[tuple[str, int]] | None = None, features: int = 1 << 14,
          penalty: float = 0.001) -> PipelineModel:
    """Fit the classifier on a small table of (url, 1 if unwanted)."""
    urls = spark.createDataFrame(labelled or labelled_urls(), "url string, label int")
    host, path = url_parts(F.col("url"))
    rows = with_ngrams(urls.select("label", host.alias("host"), path.alias("path")))
    steps = [HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True),
             LogisticRegression(regParam=penalty, maxIter=50, standardization=False)]
    return Pipeline(stages=steps).fit(rows)


def best_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (verdict, ``host/path prefix``) that fits, as a struct; null if none does."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        of_host, _, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith("/" + of_path)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: PipelineModel | None = None,
               threshold: float = 0.65) -> DataFrame:
    """A verdict for the URL of every row.

    A rule fits its host and all subdomains where the path starts with the rule's; the longest wins.
    URLs without a fitting rule are blocked when the model's score reaches ``threshold``. Null URLs and
    those without ``://`` have an empty host and path, fit no rule and are scored like any other.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``, one row per input row.
    """
    model = train(pages.sparkSession) if model is None else model
    host, path = url_parts(F.col("url"))
    rows = with_ngrams(pages.select("page_id", host.alias("host"), path.alias("path")))
    score = vector_to_array("probability")[1]
    rule = best_rule(F.col("host"), F.col("path"), rules)
    return model.transform(rows).select("page_id", "host", "path", rule.alias("r"), score.alias("score")).select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow")).alias("verdict"),
        "score")
