"""Score texts for quality with an ensemble of readable rules.

Shallow trees are fitted on statistics of labelled texts; every path in them is a conjunctive rule
("share of symbols over 0.1 and words under 6 letters"). A logistic model with lasso penalty keeps
the few rules that matter, and those are compiled into one Spark column expression, so scoring a
corpus is a single pass of built-in functions.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transect.llm.mixing import word_count
from transect.llm.staging import packed_columns, read_corpus, staged

STATISTICS = ("log_words", "word_length", "capitals", "symbols", "digits", "distinct_words", "line_words")
#: Labelled texts the rules are fitted on, at most.
MAX_TRAINING_ROWS = 20_000
GOOD = 0.7
_CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)$")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of the whole ``text`` (null: empty) in columns named ``STATISTICS``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.greatest(word_count(text), F.lit(1))

    def share(of: str) -> Column:
        return (F.char_length(text) - F.char_length(F.regexp_replace(text, of, ""))) / chars

    return docs.withColumns({
        "log_words": F.log1p(word_count(text)),
        "word_length": F.char_length(text) / words,
        "capitals": share(r"\p{Lu}+"),
        "symbols": share(r"[^\p{L}\p{M}\p{N}\s]+"),
        "digits": share("[0-9]+"),
        "distinct_words": F.size(F.array_distinct(F.split(text, r"\s+"))) / words,
        "line_words": words / (F.regexp_count(text, F.lit("\n")) + 1),
    })


def tree_rules(description: str) -> list[str]:
    """Every path of a tree, from the text form Spark gives it, as an SQL condition."""
    rules, path = [], []
    for line in description.splitlines():
        if found := _CONDITION.match(line):
            depth, feature, sign, value = found.groups()
            path = [p for p in path if p[0] < len(depth)] + [(len(depth), f"{STATISTICS[int(feature)]} {sign} {float(value)!r}D")]
            rules.append(" AND ".join(sorted(condition for _, condition in path)))
    return rules


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> tuple[float, dict[str, float]]:
    """Intercept and weight per rule, from ``STATISTICS`` and a 0/1 column ``quality``.

    Without labels of both kinds there are no rules, and the intercept says which kind there is
    (good, if none).
    """
    labelled = labelled.withColumn("quality", F.col("quality").cast("double")).where("quality IN (0, 1)")
    classes = {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(classes) < 2:
        return (-5.0 if 0.0 in classes else 5.0), {}
    share = MAX_TRAINING_ROWS / sum(classes.values())
    chosen = labelled.where(F.pmod(F.xxhash64(*STATISTICS), F.lit(1_000_000)) < share * 1_000_000)
    chosen = staged(chosen.select(*STATISTICS, "quality"), "quality_sample")
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(chosen)
    forest = RandomForestClassifier(labelCol="quality", numTrees=trees, maxDepth=depth, seed=5).fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    if not rules:
        return 5.0, {}
    held = chosen.select("quality", array_to_vector(F.array(*[F.expr(r).cast("double") for r in rules])).alias("features"))
    model = LogisticRegression(labelCol="quality", elasticNetParam=1.0, regParam=penalty, standardization=False).fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, model.coefficients) if w}
    return float(model.intercept), weights


def rule_score(intercept: float, weights: dict[str, float]) -> Column:
    """The probability of good quality as one expression over ``STATISTICS``."""
    total = " + ".join([f"{intercept!r}D", *(f"IF({rule}, {w!r}D, 0D)" for rule, w in weights.items())])
    return F.expr(f"1 / (1 + exp(-({total})))")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, and those without an id, are never used for fitting."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def training_rows(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    return statistics.where(~held_out()).select("doc_id", *STATISTICS).join(labels.select("doc_id", "quality"), "doc_id")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every one of the ``documents`` with rules fitted on ``labels``."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    statistics = staged(with_statistics(docs).drop("text"), "text_statistics")
    score = rule_score(*fit_rules(training_rows(statistics, read_corpus(spark, folder, "labels"))))
    return statistics.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``GOOD``, with their own columns."""
    packed, columns = packed_columns(docs, ["doc_id", "text"])
    # Written, as the rules use each statistic many times.
    rows = staged(with_statistics(packed), "documents_with_statistics")
    score = rule_score(*fit_rules(training_rows(rows, labels)))
    return rows.where(score >= GOOD).select(*columns)
