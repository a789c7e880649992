"""Packing and tokenization against the tokenizer library and the rules for sequences."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from transect.llm import packing
from transect.llm.tokens import text_encoder

# Made-up texts with rare characters, control strings and odd spacing.
TEXTS = [
    "It's a Test, isn't it?  We'll see...", "", " \n\t ", "naïve Œuvre 12½ ²³ 3.14", "ΑΣ ΣΑ İstanbul ǅ", "a<|endoftext|>b",
    "日本語 text 漢字", "x\x1cy\x85z", "don'ts 'set under_score --- ### $$$", "e\u0301 café", "“quotes” — dash… €5", "🙂 emoji",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    return packing.read_tokenizer()


def test_ids_equal_the_library(tokenizer_json):
    library, encode = Tokenizer.from_str(tokenizer_json), text_encoder(tokenizer_json)
    for text in TEXTS:
        assert encode(text) == library.encode(text, add_special_tokens=False).ids, text


def test_other_vocabularies_use_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    text = "Some words, some 123."
    assert text_encoder(content)(text) == Tokenizer.from_str(content).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("histogram", [{}, {4096: 3}, {3000: 100}, {1: 5}, {2100: 7, 2000: 7, 96: 3}, {n: 1 for n in range(1, 4097, 37)}])
def test_slots_take_every_rank_once(histogram):
    slots, sequences, _ = packing.plan_slots(histogram)
    taken = {length: [] for length in histogram}
    for length, first, pieces, sequence, each, offset, *_ in slots:
        taken[length] += range(first, first + pieces)
        assert sequence + pieces // each <= sequences and offset + each * length <= 4096
    assert {length: sorted(ranks) for length, ranks in taken.items()} == {n: list(range(c)) for n, c in histogram.items()}


def test_documents_are_packed_whole_with_little_padding(spark, tokenizer_json):
    # 80 equal texts that fit a sequence once only, a long one, an empty and a null one.
    texts = ["word " * 2500] * 80 + ["some other words " * 4000, "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = packing.packed_documents(docs, tokenizer_json).toPandas()
    encode = text_encoder(tokenizer_json)
    for doc_id, parts in rows.groupby("doc_id"):
        ids, at = np.array([*encode(texts[doc_id] or ""), 2], "<u4"), 0
        for part in parts.sort_values("start").itertuples():
            assert part.start == at and part.doc_tokens == len(ids)
            assert part.ids_crc32 == zlib.crc32(ids[at:at + part.length].tobytes())
            at += part.length
        assert at == len(ids)
    padding = 0
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 4096
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else 4096 - ends[-1]
    assert padding <= 0.01 * rows.length.sum()


def test_no_documents(spark, tokenizer_json):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json).count() == 0
