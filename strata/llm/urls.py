"""URL filtering by allow and block rules, and by boosted trees on lexical features where no rule fits.

The URLs that rules decide are the labelled examples. Gradient-boosted trees learn from them what blocked URLs
look like: length, depth, share of digits, character entropy, number of parameters, and how often URLs with the
same host suffixes are blocked. Everything is built from Spark functions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settle, small_side

ALLOW, BLOCK = "allow", "block"
TRAINING_URLS = 20_000  # about as many labelled URLs are used to fit the trees
PRIOR = 5  # suffix statistics start from so many URLs with the overall share
_SUFFIXES = ("suffix_1", "suffix_2", "suffix_3")
_LEXICAL = ("url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_share", "entropy",
            "parameters", "hyphens", "secure")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), else null.

    A rule is a host and the start of a path, such as ``example.org/es/``; it also fits the host's subdomains.
    """
    fitting = []
    for rule, verdict in sorted(rules.items(), key=lambda x: (-len(x[0]), x[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting)


def lexical_features(df: DataFrame) -> DataFrame:
    """Add the lexical feature columns and the host suffixes of one to three labels; a null url counts as empty."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(url, "")),
                         lambda c: F.when(c == "", 0.0).otherwise((F.length(url) - F.length(F.replace(url, c))) / size))
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    query = F.regexp_extract(url, "(?s)\\?([^#]*)", 1)
    return df.select(
        "*", F.length(url).alias("url_length"), F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), count(F.col("host"), "\\.").alias("host_depth"),
        count(F.col("path"), "/").alias("path_depth"), (count(url, "[0-9]") / size).alias("digit_share"),
        entropy.alias("entropy"), F.when(query == "", 0).otherwise(count(query, "&") + 1).alias("parameters"),
        count(F.col("host"), "-").alias("hyphens"), url.startswith("https:").cast("int").alias("secure"),
        *_host_suffixes())


def _host_suffixes() -> list[Column]:
    return [F.substring_index("host", ".", -i).alias(name) for i, name in enumerate(_SUFFIXES, 1)]


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Decide each page's URL: (page_id, url, host, path, rule, verdict, block_score), one row per input row.

    ``verdict`` is that of the longest fitting rule. Where none fits, ``rule`` is null and the trees decide:
    ``block`` if the score is at least 0.5. The trees learn from about ``TRAINING_URLS`` URLs that rules decide,
    drawn by a hash of the URL, so a rerun gives the same verdicts; how often a host's URLs are blocked is counted on
    all that rules decide. If the rules decide no URL, or all alike,
    there is nothing to learn: the score is the share of blocked ones, and 0 without any.
    """
    host, path = host_and_path(F.col("url"))
    parsed = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
              .withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules)))
    labelled = parsed.where("matched IS NOT NULL").withColumn("label", (F.col("matched.verdict") == BLOCK).cast("int"))
    count, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = blocked / count if count else 0.0
    if 0 < blocked < count:
        scored = _boosted(parsed, labelled, min(1.0, TRAINING_URLS / count), share)
    else:
        scored = parsed.withColumn("block_score", F.lit(share))
    return scored.select("page_id", "url", "host", "path", "matched.rule",
                         F.coalesce("matched.verdict", F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW))
                         .alias("verdict"), "block_score")


def _boosted(parsed: DataFrame, labelled: DataFrame, part: float, share: float) -> DataFrame:
    taken = F.pmod(F.xxhash64(F.lit("train"), "url"), F.lit(1_000_000)) < int(part * 1_000_000)
    training = settle(lexical_features(labelled.where(taken)).drop("matched"), "labelled-urls")
    hosts = settle(labelled.select("label", *_host_suffixes()).groupBy(*_SUFFIXES)
                   .agg(F.sum("label").alias("blocked"), F.count("*").alias("urls")), "labelled-hosts")
    suffixes = [small_side(settle(
        hosts.groupBy(F.col(name).alias(f"_{name}"))
        .agg(((F.sum("blocked") + PRIOR * share) / (F.sum("urls") + PRIOR)).alias(f"{name}_blocked")), "url-suffixes"))
        for name in _SUFFIXES]

    def features(df: DataFrame) -> DataFrame:
        for name, blocked in zip(_SUFFIXES, suffixes, strict=True):
            df = df.join(blocked, F.col(name) == F.col(f"_{name}"), "left").withColumn(
                f"{name}_blocked", F.coalesce(f"{name}_blocked", F.lit(share)))
        inputs = [*_LEXICAL, *(f"{name}_blocked" for name in _SUFFIXES)]
        return VectorAssembler(inputCols=inputs, outputCol="features").transform(df)

    model = GBTClassifier(maxIter=20, maxDepth=4, seed=7).fit(features(training).select("label", "features"))
    return (model.transform(features(lexical_features(parsed)))
            .withColumn("block_score", vector_to_array("probability")[1]))
