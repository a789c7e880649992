"""Allow or block web addresses: explicit rules first, a learned lexical model for the rest.

The model is gradient-boosted trees over the address alone (length, depth, digits, entropy,
parameters, suffix statistics). Its labels are the addresses that the rules decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.llm.staging import read_corpus, staged

ALLOW, BLOCK = "allow", "block"
#: Host and path prefix -> verdict. A rule fits its host and all subdomains; the longest wins.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
#: Labelled addresses the trees are fitted on, at most; suffix statistics use all of them.
MAX_TRAINING_ROWS = 50_000
FEATURES = ("length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "parameters",
            "entropy", "suffix_blocked", "folder_blocked")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substring(url, F.char_length(rest) + 4, F.char_length(url)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit("/" + rule_path))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character over letters, digits and the rest (as one symbol)."""
    total = F.greatest(F.char_length(text), F.lit(1)).cast("double")
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    lower = F.lower(text)
    counts = [F.char_length(text) - F.char_length(F.translate(lower, c, "")) for c in letters]
    counts.append(F.char_length(F.translate(lower, letters, "")))
    parts = [F.when(n > 0, -n / total * F.log2(n / total)).otherwise(0.0) for n in counts]
    return reduce(Column.__add__, parts)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the model's features that need no labels, from ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)
    return urls.withColumns({
        "length": length.cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "depth": F.size(F.expr("filter(split(path, '/'), part -> part != '')")).cast("double"),
        "labels": F.size(F.split("host", "[.]")).cast("double"),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "entropy": _entropy(url),
        "suffix": F.regexp_extract("host", "[^.]*$", 0),
        "folder": F.regexp_extract("path", "^/([^/]*)/", 1),
    })


def _block_rate(labelled: DataFrame, column: str) -> DataFrame:
    """Smoothed share of blocked addresses per value; one row per suffix or top folder."""
    return labelled.groupBy(column).agg(
        ((F.sum(F.col("blocked") * F.col("weight")) + 5) / (F.sum("weight") + 10)).alias(f"{column}_blocked"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score``.

    ``rule`` is the one that decided, null where the model did; ``block_score`` is null where a
    rule did. Null and malformed addresses have empty parts and are judged by the model like any
    other. While the rules decide no address or all alike, the model allows everything.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", F.col("url").cast("string")).withColumn("host", host).withColumn("path", path)
    urls = urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    blocking = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    urls = urls.withColumn("blocked", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking).cast("double")))
    urls = staged(lexical_features(urls), "url_features")
    labelled = urls.where("rule IS NOT NULL")
    classes = {r.blocked: r["count"] for r in labelled.groupBy("blocked").count().collect()}
    result = ["page_id", "host", "path", "rule"]
    rule_verdict = F.when(F.col("blocked") == 1, BLOCK).when(F.col("blocked") == 0, ALLOW)
    if len(classes) < 2:
        return urls.select(*result, F.coalesce(rule_verdict, F.lit(ALLOW)).alias("verdict"),
                           F.lit(None).cast("double").alias("block_score"))
    # Rules block and allow at their own rates; the model weighs both verdicts alike.
    weight = F.when(F.col("blocked") == 1, 1 / classes[1.0]).otherwise(1 / classes[0.0]) * sum(classes.values()) / 2
    labelled = labelled.withColumn("weight", weight)
    suffixes, folders = _block_rate(labelled, "suffix"), _block_rate(labelled, "folder")

    def featured(rows: DataFrame) -> DataFrame:
        rows = rows.join(suffixes, "suffix", "left").join(folders, "folder", "left").withColumns({
            "suffix_blocked": F.coalesce("suffix_blocked", F.lit(0.5)),
            "folder_blocked": F.coalesce("folder_blocked", F.lit(0.5))})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)

    share = min(1.0, MAX_TRAINING_ROWS / sum(classes.values()))
    chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000
    model = GBTClassifier(featuresCol="features", labelCol="blocked", weightCol="weight", maxIter=10, maxDepth=3, seed=7).fit(
        featured(labelled.where(chosen)).select("features", "blocked", "weight"))
    scored = model.transform(featured(urls.where("rule IS NULL")))
    scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    return urls.where("rule IS NOT NULL").select(
        *result, rule_verdict.alias("verdict"), F.lit(None).cast("double").alias("block_score")).unionByName(
        scored.select(*result, F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW).alias("verdict"), "block_score"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every one of the ``pages``."""
    return judge_urls(read_corpus(spark, folder, "pages"))
