"""Token counts against the tokenizer library; all texts are made up for the tests."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from rentscope.llm import token_counts


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def texts():
    rng = random.Random(2)
    yield from (None, "", " ", "  ", "\n\n", "a  b", " a ", "<s> </s> <0x41>", "a\0b", "a▁b", "日本語 😀😀")
    yield from ("a" * 5000, " " * 5000, "=" * 700 + "ab" * 400, "word " * 20000)
    yield "".join(rng.choices("ABCDEFabcdef0123456789+/", k=3000))
    for letters in ("ab", "etaoinshr  ", "aé ß\n\t.,!-", "日本の 語a"):
        yield from ("".join(rng.choices(letters, k=rng.randint(1, 70))) for _ in range(300))


def test_counts_equal_the_library(spark, model):
    rows = [(i, t, "s") for i, t in enumerate([*texts(), *list(texts())[:40]])]
    got = token_counts.count_tokens(
        spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(5), model)
    assert got.columns == ["doc_id", "text", "n_tokens"]
    library = SentencePieceProcessor(model_proto=model)
    want = {i: len(library.encode(t or "")) for i, t, _ in rows}
    assert {r[0]: r[2] for r in got.collect()} == want


def test_an_empty_table_stays_empty(spark, model):
    assert token_counts.count_tokens(spark.createDataFrame([], "text string"), model).count() == 0
