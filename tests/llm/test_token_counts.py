"""Tests that token counts computed from distinct pre-tokens match the `tokenizers` library."""

from __future__ import annotations

import sys

import pytest
from tokenizers import Tokenizer

from eventweir.llm import queries
from eventweir.llm.pretokens import tokenizer_file
from eventweir.llm.token_counts import TokenCounter
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents, read_texts
from tests.support import assert_same_rows, collect_rows


def compute_reference_counts(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    input_texts = [text or "" for text in texts.values()]
    encodings = Tokenizer.from_file(
        tokenizer_file(queries.TOKENIZER_FILE)
    ).encode_batch(input_texts, add_special_tokens=False)
    return [
        (doc_id, len(text.encode()), len(tokens))
        for doc_id, text, tokens in zip(texts, input_texts, encodings)
    ]


@pytest.fixture(scope="module")
def counter(spark) -> TokenCounter:
    return TokenCounter(spark, tokenizer_file(queries.TOKENIZER_FILE))


@pytest.mark.parametrize("common_pretokens", [0, 20, 250_000])
def test_counts_are_independent_of_pretoken_broadcast_size(
    spark, counter, common_pretokens
):
    generator = TextGenerator(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generator.prose(5) + " the the" for _ in range(50)],
        generator.prose(3_000),
        "x" * 50_000,
    ]
    counts_df = counter.count(documents(spark, texts), common_pretokens)
    assert_same_rows(
        collect_rows(counts_df), compute_reference_counts(dict(enumerate(texts)))
    )


def test_unicode_splitting_matches_tokenizers_library(spark, counter):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"{chr(p)}'s{chr(p)}000" for p in code_points[start : start + 500])
        for start in range(0, len(code_points), 500)
    ]
    assert_same_rows(
        collect_rows(counter.count(documents(spark, texts))),
        compute_reference_counts(dict(enumerate(texts))),
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(spark, tokenizer_file("word_bpe_49k.json"))


def test_job_flags_documents_over_token_limit(spark, sample_dir):
    expected = [
        (*row, row[2] > 1024)
        for row in compute_reference_counts(read_texts(sample_dir))
    ]
    assert_same_rows(collect_rows(queries.token_counts(spark, sample_dir)), expected)
