"""URL filter: rules decide first, boosted trees judge the rest by how an URL looks.

The URLs that a rule decides are the labelled examples. The trees learn from
their length, depth, digits, entropy, parameters and the record of their suffix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.storage import ensure_checkpoint_dir, fresh_path, write_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "hyphens", "digit_ratio", "entropy", "parameters",
            "suffix_share", "suffix_blocked")


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return (urls.withColumn("host", F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER))
            .withColumn("path", F.regexp_extract(url, _PARTS, 2)))


def with_rule(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Adds ``rule`` and ``rule_verdict`` of the longest rule that fits, null if none does; of equals, a block wins."""
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name))
    none = F.lit(None).cast("string")
    return (urls.withColumn("rule", F.coalesce(*[F.when(r.fits(), r.name) for r in ranked], none))
            .withColumn("rule_verdict", F.coalesce(*[F.when(r.fits(), r.verdict) for r in ranked], none)))


def _count(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def _entropy(text: Column) -> Column:
    """Bits a character, over letters, digits and all other signs as one."""
    size = F.greatest(F.length(text), F.lit(1))
    counts = [_count(text, c) for c in _LOWER + "0123456789"]
    counts.append(F.length(F.regexp_replace(text, "[a-z0-9]", "")))
    return sum((F.when(n > 0, -n / size * F.log2(n / size)).otherwise(0.0) for n in counts), F.lit(0.0))


def with_features(urls: DataFrame) -> DataFrame:
    """Adds the lexical features and ``suffix``, the last label of the host."""
    url = F.lower(F.coalesce(F.col("url"), F.lit("")))
    length = F.length(url)
    return (urls.withColumn("url_length", length).withColumn("host_length", F.length("host")).withColumn("path_length", F.length("path"))
            .withColumn("depth", _count(F.col("path"), "/")).withColumn("labels", _count(F.col("host"), "."))
            .withColumn("hyphens", _count(F.col("host"), "-"))
            .withColumn("digit_ratio", F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)))
            .withColumn("entropy", _entropy(url)).withColumn("parameters", _count(url, "="))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def suffix_statistics(urls: DataFrame) -> DataFrame:
    """(suffix, suffix_share, suffix_blocked): its share of all URLs and how often rules block it.

    The rate is drawn towards one half by two made-up examples, so that an
    unlabelled suffix speaks for neither side.
    """
    blocked, labelled = F.count_if(F.col("rule_verdict") == "block"), F.count("rule_verdict")
    return urls.groupBy("suffix").agg((F.count("*") / F.lit(urls.count())).alias("suffix_share"),
                                      ((blocked + 1) / (labelled + 2)).alias("suffix_blocked"))


def judge_urls(urls: DataFrame, rules: tuple[Rule, ...] = RULES, max_rows: int = 50_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row.

    The trees learn from at most about ``max_rows`` URLs that rules decide, drawn by
    hash; suffix statistics count all rows. If the rules decide all alike, or none,
    the rest gets that verdict, or allow. Null URLs are judged as empty ones.
    Columns of these names are replaced.
    """
    spark = urls.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")])
    known = with_rule(with_host_and_path(urls.select(row.alias("row"), "url")), rules)
    known = write_table(with_features(known), fresh_path(spark, "urls"))
    statistics = write_table(suffix_statistics(known), fresh_path(spark, "suffixes"))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known.join(statistics, "suffix"))
    labelled = {r["rule_verdict"]: r["n"] for r in known.groupBy("rule_verdict").agg(F.count("*").alias("n")).collect()}
    labelled.pop(None, None)
    if len(labelled) < 2:
        method = F.lit(next(iter(labelled), "allow"))
    else:
        share = min(1.0, max_rows / sum(labelled.values()))
        drawn = F.pmod(F.xxhash64(F.lit("sample"), "url"), F.lit(1 << 30)) < int(share * (1 << 30))
        sample = rows.where(F.col("rule_verdict").isNotNull() & drawn)
        sample = sample.select("features", (F.col("rule_verdict") == "block").cast("double").alias("label"))
        ensure_checkpoint_dir(spark)
        rows = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(sample).transform(rows)
        method = F.when(F.col("prediction") > 0, "block").otherwise("allow")
    return rows.select("row.*", "host", "path", "rule", F.coalesce("rule_verdict", method).alias("verdict"))
