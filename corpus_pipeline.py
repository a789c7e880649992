"""From raw documents to packed training sequences, in five stages.

Each stage reads the documents that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transect.llm.mixing import mixed_documents
from transect.llm.near_copies import distinct_documents
from transect.llm.packing import packed_documents, read_tokenizer
from transect.llm.quality import good_documents
from transect.llm.secrets import masked_documents, read_vocabulary
from transect.llm.staging import read_corpus, staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, read_corpus(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return distinct_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return masked_documents(docs, read_vocabulary())


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target shares; documents may repeat or be taken in part."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack into training sequences."""
    return packed_documents(docs, read_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near_copies", drop_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
