"""URL filters: host and path rules, and boosted trees for URLs without a rule.

URLs that a rule decides are the labelled examples.  The trees see only how a
URL is written: lengths, depth, digits, entropy, parameters, and how often the
labelled URLs with the same host ending are blocked.  Everything runs in
DataFrame operations and Spark's own tree learner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import read_table, work_dir

TREES, DEPTH = 12, 4
#: Most labelled URLs that the trees are grown on, chosen by a hash of the URL.
TRAINING_URLS = 200_000
#: Parts into which labelled URLs fall, so that none is described by its own label.
FOLDS = 5
#: Weight of the overall share of blocked URLs in that of a host ending.
PRIOR_URLS = 20.0


@dataclass(frozen=True)
class Rule:
    """``host/path`` with the verdict for that host, its subdomains and paths that start so."""

    pattern: str
    verdict: str


RULES = (Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
         Rule("net/es/", "block"), Rule("net/fr/", "block"))


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Pattern and verdict of the longest rule that fits, or null."""
    chosen = None
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        rule_host, _, rule_path = rule.pattern.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(f"/{rule_path}"))
        found = F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, found) if chosen is None else chosen.when(fits, found)
    return chosen if chosen is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """How a URL is written, as numbers."""
    text = F.coalesce(url, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    symbols = F.split(text, "")
    counts = F.transform(F.array_distinct(symbols), lambda c: F.size(F.array_remove(symbols, c)))
    entropy = F.aggregate(counts, F.lit(0.0), lambda total, left: total - (
        (F.size(symbols) - left) / F.size(symbols)) * F.log2((F.size(symbols) - left) / F.size(symbols)))
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    return {"url_length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
            "host_depth": F.regexp_count(host, F.lit(r"\.")), "path_depth": F.regexp_count(path, F.lit("/")),
            "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / length, "hyphens": F.regexp_count(text, F.lit("-")),
            "entropy": entropy, "parameters": F.when(query == "", 0).otherwise(F.regexp_count(query, F.lit("&")) + 1)}


def describe(urls: DataFrame, url_column: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Distinct URLs with host, path, rule and verdict, ending of the host, and lexical features."""
    parts = (urls.select(F.col(url_column).alias("url")).distinct()
             .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    return (parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .select("url", "host", "path", "found.rule", "found.verdict",
                    F.element_at(F.split("host", r"\."), -1).alias("ending"),
                    *[c.cast("double").alias(k) for k, c in features.items()]))


def with_ending_share(rows: DataFrame, labelled: DataFrame, own_fold: bool) -> DataFrame:
    """Add ``ending_share``: how many labelled URLs with the same host ending are blocked.

    With ``own_fold`` each row's fold is left out of its figures.
    """
    counts = labelled.groupBy("ending", "fold").agg(F.sum("label").alias("blocked"), F.count("*").alias("urls"))
    totals = counts.groupBy("ending").agg(F.sum("blocked").alias("all_blocked"), F.sum("urls").alias("all_urls"))
    joined = rows.join(totals, "ending", "left")
    blocked, urls = F.coalesce("all_blocked", F.lit(0.0)), F.coalesce("all_urls", F.lit(0))
    if own_fold:
        joined = joined.join(counts, ["ending", "fold"], "left")
        blocked, urls = blocked - F.coalesce("blocked", F.lit(0.0)), urls - F.coalesce("urls", F.lit(0))
    return joined.withColumn("ending_share", (blocked + 0.5 * PRIOR_URLS) / (urls + PRIOR_URLS))


def assembler(rows: DataFrame) -> VectorAssembler:
    """Puts the numbers of :func:`describe` and the ending's share into one vector."""
    text = {"url", "host", "path", "rule", "verdict", "ending"}
    numbers = [c for c, kind in rows.dtypes if kind == "double" and c not in text | {"label"}]
    return VectorAssembler(inputCols=sorted({*numbers, "ending_share"}), outputCol="features")


def learn_blocking(described: DataFrame, most: int = TRAINING_URLS) -> tuple[GBTClassificationModel | None, DataFrame]:
    """Grow trees on URLs that a rule decides; also returns these labelled URLs.

    Without labelled URLs of both verdicts there is no model.
    """
    labelled = (described.where("verdict IS NOT NULL")
                .withColumns({"label": (F.col("verdict") == "block").cast("double"),
                              "fold": F.pmod(F.xxhash64("url"), F.lit(FOLDS))}))
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None, labelled
    share = min(1.0, most / sum(sizes.values()))
    chosen = labelled.where(F.pmod(F.xxhash64("url", F.lit("training")), F.lit(1 << 20)) < share * (1 << 20))
    training = with_ending_share(chosen, labelled, own_fold=True)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, labelCol="label", featuresCol="features")
    return trees.fit(assembler(described).transform(training).select("label", "features")), labelled


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict for every URL: that of its longest rule, else that of the trees.

    Returns the id column, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` (``allow`` or ``block``) and ``block_chance`` (null with a rule).
    A null URL, or one without ``://``, has an empty host and path.  If the rules
    label no URLs of both kinds, URLs without a rule are allowed.
    """
    spark = pages.sparkSession
    path = f"{work_dir(spark, 'url-filter')}/urls"
    describe(pages, url_column, rules).write.parquet(path)
    described = spark.read.parquet(path)
    model, labelled = learn_blocking(described)
    unruled = described.where("verdict IS NULL")
    if model is None:
        judged = unruled.select("url", F.lit(0.0).alias("block_chance"))
    else:
        rows = assembler(described).transform(with_ending_share(unruled, labelled, own_fold=False))
        judged = model.transform(rows).select("url", vector_to_array("probability")[1].alias("block_chance"))
    by_trees = F.when(F.col("block_chance") >= 0.5, "block").otherwise("allow")
    host, rest = url_host(F.col("url")), url_path(F.col("url"))
    ruled = (pages.select(F.col(id_column), F.col(url_column).alias("url"))
             .select(id_column, "url", host.alias("host"), rest.alias("path"))
             .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    decided = ruled.where("found IS NOT NULL").select(
        id_column, "host", "path", "found.rule", "found.verdict", F.lit(None).cast("double").alias("block_chance"))
    learnt = (ruled.where("found IS NULL").withColumn("url", F.coalesce("url", F.lit("")))
              .join(judged.withColumn("url", F.coalesce("url", F.lit(""))).dropDuplicates(["url"]), "url")
              .select(id_column, "host", "path", F.lit(None).cast("string").alias("rule"), by_trees.alias("verdict"),
                      "block_chance"))
    return decided.unionByName(learnt)


def run_judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages."""
    return judge_urls(read_table(spark, base_dir, "pages"))
