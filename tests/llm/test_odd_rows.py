"""Every corpus job on missing values, repeated rows, clashing column names and empty tables.

All rows are made up.
"""

import pytest
from pyspark.sql import functions as F

from transect.llm import chat, licenses, mixing, near_copies, neighbours, packing, quality, secrets, url_filter, vector_dedup
from tests.llm.words import prose

#: Names that the jobs use for columns of their own.
CLASHING = ("size", "key", "keys", "rank", "secrets", "words", "group_id", "kept", "taken", "length", "_others", "_order", "Score")


@pytest.fixture(scope="module")
def docs(spark):
    long_text = prose(1, 30_000)
    rows = [(i, prose(i, 120), "en", "a") for i in range(12)]
    rows += [(3, prose(3, 120), "en", "a"), (20, None, None, None), (21, "", "en", None), (22, long_text, None, "b"),
             (None, prose(50, 90), "en", "a"), (None, prose(51, 90), "en", "b"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumn("n_chars", F.char_length("text").cast("long")).withColumns({c: F.lit("own") for c in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(10)] + [(None, 1), (1, None)], "doc_id long, quality int")


STAGES = {
    "quality": lambda docs, labels: quality.good_documents(docs, labels),
    "near copies": lambda docs, labels: near_copies.distinct_documents(docs),
    "secrets": lambda docs, labels: secrets.masked_documents(docs, secrets.read_vocabulary()),
    "mixing": lambda docs, labels: mixing.mixed_documents(docs),
}


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_all_columns(docs, labels, stage):
    kept = STAGES[stage](docs, labels)
    assert kept.columns == docs.columns
    assert {r["key"] for r in kept.collect()} == {"own"}
    empty = STAGES[stage](docs.where("1 = 0"), labels.where("1 = 0"))
    assert empty.columns == docs.columns and empty.count() == 0


def test_documents_without_id_stay(docs):
    kept = near_copies.distinct_documents(docs).select("doc_id").collect()
    # 21 is a copy of 20, as null counts as empty; the second row of 3 goes.
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [*range(12), 20, 22]
    assert sum(r.doc_id is None for r in kept) == 3


def test_every_token_of_odd_documents_is_packed(docs):
    packed = packing.packed_documents(docs, packing.read_tokenizer()).toPandas()
    whole = packing.tokenized_pieces(docs, packing.read_tokenizer()).toPandas()
    assert packed.length.sum() == whole.length.sum()
    assert packed.doc_id.isna().sum() >= 3


def test_scans_return_a_row_per_document(docs):
    assert licenses.scan_texts(docs).count() == docs.count()
    assert secrets.with_secrets(docs.drop("secrets"), secrets.read_vocabulary()).where("secrets IS NULL").count() == 0
    scored = quality.with_statistics(docs).select(*[F.col(c).isNull().cast("int").alias(c) for c in quality.STATISTICS])
    assert scored.agg(*[F.sum(c) for c in quality.STATISTICS]).first() == (0,) * len(quality.STATISTICS)


def test_addresses_without_id_or_text(spark):
    pages = spark.createDataFrame(
        [(None, "http://a.com/x", "own"), (1, None, "own"), (1, None, "own"), (2, "http://b.net/fr/" + "x" * 50_000, "own")],
        "page_id long, url string, verdict string")
    assert url_filter.judge_urls(pages).count() == 4


def test_events_without_order_or_names(spark):
    log = spark.createDataFrame(
        [(None, None, None, None, None, None), (1, 1, "user", None, "delta", "a"), (1, 1, "user", 5, None, "b")],
        "conv_id long, message int, role string, sequence long, event string, text string")
    folded = {(r.conv_id, r.message): (r.role, r.text) for r in chat.fold_events(log).collect()}
    assert folded == {(None, None): ("", ""), (1, 1): ("user", "ab")}
    assert chat.conversation_digests(log).count() == 2


def test_vectors_without_id(spark):
    vectors = spark.createDataFrame(
        [(None, 1, [1.0, 0.0]), (None, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 1, [1.0, 0.0]), (2, 1, [1.0, 0.0]), (3, None, [1.0, 0.1])],
        "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("own"))
    linked = vector_dedup.link_vectors(vectors).collect()
    assert len(linked) == 6
    assert {(r.component_id, r.kept, r.n_links) for r in linked if r.vec_id is None} == {(None, True, 0)}
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 1).collect()
    assert {r.vec_id for r in found} == {2, 3}
