"""Judging web addresses by rules, and by boosted trees where no rule fits.

The trees see lexical features only: lengths, depth, share of digits, entropy
of the characters, number of parameters, and how often addresses with the same
host suffix were blocked.  They learn from the addresses that the rules label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_groups, stored, table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Fits `host` and all its subdomains where the path starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)
SAMPLE_ROWS = 20_000
TREES = 12
DEPTH = 4
FEATURES = (
    "url_length",
    "host_length",
    "host_labels",
    "depth",
    "digit_ratio",
    "entropy",
    "parameters",
    "suffix_blocked",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without `://`."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(
        F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: tuple[UrlRule, ...]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        own = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        fits = own & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the features that need the address alone, and its host's suffix."""
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    letters = F.filter(F.split(url, ""), lambda c: c != "")

    def add(total: Column, c: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
        return total - share * F.log2(share)

    return urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_labels": F.size(F.split("host", r"\.")).cast("double"),
            "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
            "entropy": F.aggregate(F.array_distinct(letters), F.lit(0.0), add),
            "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")).cast("double"),
            "suffix": F.substring_index("host", ".", -2),
        }
    )


def judge(urls: DataFrame, rules: tuple[UrlRule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """All columns of `urls` (which has url) with host, path, rule, verdict and, where no rule fits, chance_blocked.

    The trees are fitted on about `sample_rows` of the addresses that rules
    decide.  If these all have one verdict, the others get it too; if there are
    none, all are allowed.  A null address has an empty host and path and is
    judged like any other.  Columns of `urls` that have the name of a new one
    are replaced.
    """
    own = [F.col(f"row.`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict", "chance_blocked")]
    host, path = host_and_path(F.col("url"))
    ruled = urls.select("url", F.struct(*urls.columns).alias("row"), host.alias("host"), path.alias("path"))
    ruled = ruled.withColumn("fit", fitting_rule(rules))
    data = _lexical(ruled)
    blocked = (F.col("fit.verdict") == BLOCK).cast("double")
    labelled = data.filter("fit is not null").withColumn("label", blocked)
    suffixes = data.withColumn("label", blocked).groupBy("suffix").agg(
        F.sum("label").alias("bad"), F.count("label").alias("n"), F.count(F.lit(1)).alias("group_size")
    )
    suffixes = stored(suffixes, "suffixes")
    total = suffixes.agg(F.sum("bad"), F.sum("n"), F.sum("group_size")).first()
    bad, n, everything = total[0] or 0.0, total[1] or 0, total[2] or 0
    keep = [*own, "host", "path", F.col("fit.rule").alias("rule")]
    if bad in (0.0, float(n)):
        rest = F.lit(BLOCK if n and bad else ALLOW)
        return ruled.select(*keep, F.coalesce("fit.verdict", rest).alias("verdict"), F.lit(bad / max(n, 1)).alias("chance_blocked"))
    rate = (F.coalesce("bad", F.lit(0.0)) + bad / n) / (F.coalesce("n", F.lit(0)) + 1)
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def features(df: DataFrame) -> DataFrame:
        joined = join_groups(df, suffixes, ["suffix"], everything).withColumn("suffix_blocked", rate)
        return assemble.transform(joined)

    sample = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / n))
    # Stored first, so that all tasks take part in the scan.
    sample = stored(features(sample).select(*FEATURES, "label"), "sample").coalesce(4)
    sample = assemble.transform(sample).select("features", "label")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=11).fit(sample)
    judged = trees.transform(features(data))
    chance = vector_to_array("probability")[1]
    verdict = F.coalesce("fit.verdict", F.when(chance > 0.5, BLOCK).otherwise(ALLOW))
    return judged.select(*keep, verdict.alias("verdict"), chance.alias("chance_blocked"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge(table(spark, root, "pages").select("page_id", "url"))
