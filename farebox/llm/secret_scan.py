"""Secrets in texts, told apart from widely copied examples by who holds them.

Patterns give candidates.  Every candidate value is then looked up in the whole
corpus: how many distinct repositories and owners have it.  A value that many
owners hold is an example from some manual; one that stays with its owner and
looks random is probably live.  Plain random-looking tokens are reported only
if they pass that test, while the patterns of known secrets always are.

All of it is column expressions and SQL.  The positions of matches come from
the lengths of the matches and of the text between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import read_table, work_dir

#: A value with more owners than this is a copied example.
MOST_OWNERS = 3
#: So is one in more repositories than this, unless they all have one owner.
MOST_REPOSITORIES = 10
#: A value looks random from this many different characters on, letters and digits among them.
DISTINCT_CHARACTERS = 8
#: Values that make up over a thousandth of all candidates are joined by broadcast: a thousand at most.
HOT_SHARE = 1000


@dataclass(frozen=True)
class Pattern:
    """A regular expression, the group that holds the secret value, and its least length."""

    kind: str
    regex: str
    group: int
    length: int


#: Always reported, in this order where two start at the same character.
KNOWN = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Reported only where the value belongs to few owners and looks random.
OPAQUE = Pattern("opaque", r"[A-Za-z0-9]{20,}", 0, 20)
_PIECES = "array<struct<kind:int,place:int,gap:bigint,size:bigint,value:string>>"
_ORDER = {p.kind: i for i, p in enumerate((*KNOWN, OPAQUE))}


def _pieces(text: Column, pattern: Pattern) -> Column:
    """The text cut at each match: length of the part before it, of the match, and the value.

    The last piece has no match.  Texts without a match give an empty array.
    """
    regex = F.lit(pattern.regex)
    cut = F.arrays_zip(F.split(text, pattern.regex, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                       F.regexp_extract_all(text, regex, F.lit(pattern.group)).alias("value"))
    pieces = F.transform(cut, lambda x, i: F.struct(
        F.lit(_ORDER[pattern.kind]).alias("kind"), i.alias("place"), F.length(x["gap"]).cast("long").alias("gap"),
        F.length(x["match"]).cast("long").alias("size"),
        F.when(F.length(x["value"]) >= pattern.length, x["value"]).alias("value")))
    return F.when(text.rlike(pattern.regex), pieces).otherwise(F.array().cast(_PIECES))


def _looks_random(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (
        F.size(F.array_distinct(F.split(value, ""))) >= DISTINCT_CHARACTERS)


def _candidates(found: DataFrame) -> DataFrame:
    """One row per match with its position; opaque tokens that touch a known secret are left out."""
    known = F.col("kind") < _ORDER[OPAQUE.kind]
    through = Window.partitionBy("row", "kind").orderBy("place")
    in_text = Window.partitionBy("row").orderBy("start", "kind")
    covered = F.coalesce(F.max(F.when(known, F.col("end"))).over(in_text) > F.col("start"), F.lit(False)) | F.coalesce(
        F.lead("start").over(in_text) < F.col("end"), F.lit(False))
    return (found.select("row", "owner", "repository", F.inline("pieces")).repartition("row")
            .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(through))
            .withColumn("start", F.col("end") - F.col("size")).where("value IS NOT NULL")
            .withColumn("covered", covered).where(known | ~F.col("covered"))
            .select("row", "owner", "repository", "kind", "start", "end", F.unhex(F.md5("value")).alias("secret"),
                    _looks_random(F.col("value")).alias("random")))


def find_secrets(docs: DataFrame, id_column: str, text_column: str, repository_column: str, owner_column: str) -> DataFrame:
    """Every document's secrets, by position, with what the corpus says about each.

    Returns the id column and ``secrets``, an array of ``start`` and ``end``
    (code points, end exclusive), ``kind``, ``secret`` (MD5 of the value),
    ``owners`` and ``repositories`` that hold the value, and ``live``: few of
    them do and it looks random.  A null or empty text has no secrets and an
    empty array.  Null repositories count as one repository, null owners as
    one owner.  Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "secret-scan")
    text = F.coalesce(F.col(text_column), F.lit(""))
    (docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                 F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
                 F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
                 F.concat(*[_pieces(text, p) for p in (*KNOWN, OPAQUE)]).alias("pieces"))
     .write.parquet(f"{path}/found"))
    found = spark.read.parquet(f"{path}/found")
    _candidates(found.where(F.size("pieces") > 0)).write.parquet(f"{path}/candidates")
    candidates = spark.read.parquet(f"{path}/candidates")

    holders = candidates.groupBy("secret").agg(
        F.count("*").alias("found"), F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    holders.write.parquet(f"{path}/holders")
    holders = spark.read.parquet(f"{path}/holders")
    hot = F.broadcast(holders.where(F.col("found") * HOT_SHARE > candidates.count()))
    judged = candidates.join(hot, "secret").unionByName(
        candidates.join(hot, "secret", "left_anti").join(holders, "secret"))

    copied = (F.col("owners") > MOST_OWNERS) | ((F.col("owners") > 1) & (F.col("repositories") > MOST_REPOSITORIES))
    names = F.array(*[F.lit(kind) for kind in _ORDER])
    listed = (judged.withColumn("live", ~copied & F.col("random"))
              .where((F.col("kind") < _ORDER[OPAQUE.kind]) | F.col("live")).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "secret", "owners", "repositories", "live"))).alias("secrets"))
              .withColumn("secrets", F.transform("secrets", lambda s: F.struct(
                  s["start"].alias("start"), s["end"].alias("end"), F.element_at(names, s["kind"] + 1).alias("kind"),
                  s["secret"].alias("secret"), s["owners"].alias("owners"), s["repositories"].alias("repositories"),
                  s["live"].alias("live")))))
    return (found.select("id", "row").join(listed, "row", "left")
            .select(F.col("id").alias(id_column), F.coalesce("secrets", F.array()).alias("secrets")))


def span_list(secrets: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def run_find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all documents, with digests of the spans that the known patterns give.

    The source of a document is its owner; each document is a repository.
    """
    found = find_secrets(read_table(spark, base_dir, "documents"), "doc_id", "text", "doc_id", "source")
    known = F.filter("secrets", lambda s: s["kind"] != OPAQUE.kind)
    return found.select(
        "doc_id", *[_number_of(p.kind) for p in KNOWN],
        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
