"""URL filtering: host and path rules first, and for all other URLs boosted trees on lexical features.

The trees learn from the URLs that rules decide. Everything runs as Spark SQL expressions and Spark's own learner.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 20_000  # labelled URLs the trees are fitted on, about
FEATURES = ["length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "suffix", "domain"]
RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host and path) that fits, as a struct of rule and verdict; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*(
        F.when(((host == at) | host.endswith("." + at)) & path.startswith(start),
               F.struct(F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, at, start in longest_first))


def _entropy(text: Column) -> Column:
    """Bits per character, from how often each distinct character occurs."""
    size = F.length(text)
    each = F.transform(F.array_distinct(F.split(text, "")), lambda c: (size - F.length(F.replace(text, c))) / size)
    return F.aggregate(F.filter(each, lambda p: p > 0), F.lit(0.0), lambda total, p: total - p * F.log2(p))


def _with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of ``_url``; ``_suffix`` and ``_domain`` are the host's last one and two labels."""
    url, host = F.col("_url"), F.col("_host")
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length(host),
        "depth": F.length("_path") - F.length(F.replace(F.col("_path"), F.lit("/"))),
        "labels": F.size(F.split(host, "[.]")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": F.when(F.length(url) > 0, _entropy(url)).otherwise(0.0),
        "parameters": F.size(F.split(url, "[?&]")) - 1,
        "_suffix": F.substring_index(host, ".", -1), "_domain": F.substring_index(host, ".", -2),
    })


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, key: str = "page_id", url: str = "url",
    sample: int = SAMPLE,
) -> DataFrame:
    """For each row: key, host, path, rule (null where none fits), verdict (allow or block).

    The trees are fitted on about ``sample`` rows that rules decide, chosen by a hash of the URL, so their cost does
    not grow with the table. If rules decide no row, or all alike, the others get that verdict, or ``allow``. A null
    URL, or one without ``://``, has an empty host and path and is judged by the trees. Repeated rows are judged alike.
    """
    urls = pages.select(F.col(key).alias("_key"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("_url"))
    urls = urls.withColumns({"_host": host_of(F.col("_url")), "_path": path_of(F.col("_url"))})
    urls = urls.withColumn("_rule", rule_for(F.col("_host"), F.col("_path"), rules))
    result = [F.col("_key").alias(key), F.col("_host").alias("host"), F.col("_path").alias("path"),
              F.col("_rule.rule").alias("rule")]

    labelled = urls.where("_rule is not null").withColumn("_block", (F.col("_rule.verdict") == "block").cast("double"))
    number, blocked = labelled.agg(F.count("*"), F.sum("_block")).first()
    if not number or blocked in (0, number):
        only = "block" if blocked else "allow"
        return urls.select(*result, F.coalesce("_rule.verdict", F.lit(only)).alias("verdict"))
    share, prior = sample / number, blocked / number
    chosen = labelled.where(F.pmod(F.xxhash64("_url"), F.lit(1_000_000)) < share * 1_000_000)
    chosen = _with_features(chosen).select("_block", "_suffix", "_domain", *FEATURES[:-2])

    def with_statistics(rows: DataFrame) -> DataFrame:
        """Adds how often the host's endings were blocked in the sample; there are at most ``sample`` of each."""
        for name in ("suffix", "domain"):
            seen = chosen.groupBy(f"_{name}").agg(((F.sum("_block") + 5 * prior) / (F.count("*") + 5)).alias(name))
            rows = rows.join(F.broadcast(seen), f"_{name}", "left").fillna(prior, [name])
        return rows

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="_block", maxIter=15, maxDepth=3, stepSize=0.2, seed=1)
    model = trees.fit(vectors.transform(with_statistics(chosen)).select("_block", "features").coalesce(8))
    judged = model.transform(vectors.transform(with_statistics(_with_features(urls))))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(*result, F.coalesce("_rule.verdict", learned).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
