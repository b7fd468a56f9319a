"""Test feature selection against a naive sliding-window implementation, and check digest similarity scores."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array

from eventweir.llm import fingerprints
from eventweir.llm.fingerprints import (
    compare_versions,
    digest,
    entropy_ranks,
    digest_similarity,
)
from eventweir.llm.ragged import raw_bytes
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import create_df, collect_rows

TEXT_GENERATOR = TextGenerator(14)
TEXTS = [TEXT_GENERATOR.prose(n) for n in (1, 2, 3, 10, 30)] + [
    "x" * 63,
    "y" * 64,
    "z" * 300,
    "",
    "ab" * 90,
]


def compute_window_entropies(text: str) -> list[float]:
    """Return the Shannon entropy of each 64-byte window, scaled so that 64 distinct bytes score 1,000."""
    data = text.encode()
    byte_distributions = (
        [count / 64 for count in Counter(data[offset : offset + 64]).values()]
        for offset in range(len(data) - 63)
    )
    return [
        -sum(prob * math.log2(prob) for prob in distribution) / 6 * 1_000
        for distribution in byte_distributions
    ]


def compute_entropy_classes(text: str) -> list[int]:
    return fingerprints.entropy_classes(raw_bytes(pa.array([text]))).tolist()[
        : max(len(text.encode()) - 63, 0)
    ]


@pytest.fixture(scope="module")
def ranks(spark) -> list[int]:
    return entropy_ranks(documents(spark, [*TEXTS, None]))


def compute_similarities(spark, ranks: list[int], pairs: list[tuple]) -> list[float]:
    pairs_df = create_df(spark, "a string, b string", pairs)
    return [
        row[0]
        for row in collect_rows(
            pairs_df.select(digest_similarity(digest("a", ranks), digest("b", ranks)))
        )
    ]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_rolling_entropy_matches_per_window_entropy(text):
    assert compute_entropy_classes(text) == pytest.approx(
        compute_window_entropies(text), abs=0.501
    )


def test_entropy_classes_are_ranked_by_corpus_frequency(ranks):
    class_counts = Counter(
        entropy for text in TEXTS for entropy in compute_entropy_classes(text)
    )
    assert [class_counts[entropy] for entropy in np.argsort(ranks)] == sorted(
        class_counts[entropy] for entropy in range(1_001)
    )


def test_selects_windows_meeting_vote_threshold_as_features(ranks):
    features = fingerprints.features(raw_bytes(pa.array(TEXTS)), ranks)
    hash_by_window: dict[bytes, int] = {}
    for text, hashes in zip(TEXTS, features.rows()):
        window_ranks = [ranks[entropy] for entropy in compute_entropy_classes(text)]
        neighbourhoods = [
            range(max(offset, 0), min(offset + 64, len(window_ranks)))
            for offset in range(-63, len(window_ranks))
        ]
        votes = Counter(
            min(offsets, key=window_ranks.__getitem__)
            for offsets in neighbourhoods
            if offsets
        )
        starts = sorted(offset for offset, count in votes.items() if count >= 16) or [
            0
        ] * bool(text)
        assert len(hashes) == len(starts)
        assert all(
            hash_by_window.setdefault(text.encode()[offset : offset + 64], value)
            == value
            for offset, value in zip(starts, hashes)
        )
    assert len(set(hash_by_window.values())) == len(hash_by_window)


def test_similarity_reflects_content_overlap(spark, ranks):
    generator = TextGenerator(15)
    text = generator.prose(60)
    other_text = generator.prose(60)
    long_text = generator.prose(12_000)
    first_half = text[: len(text) // 2]
    pairs = [
        (text, text),
        (text, f"{other_text[:77]} {text}"),
        (text, generator.reworded(text, 4)),
        (text, first_half + other_text),
    ]
    pairs += [(text, other_text), (text, long_text)]
    identical, shifted, edited, half_overlap, unrelated, unrelated_long = (
        compute_similarities(spark, ranks, pairs)
    )
    assert (
        identical == 1
        and shifted > 0.9
        and 1 > edited > 0.8
        and 0.3 < half_overlap < 0.7
        and max(unrelated, unrelated_long) < 0.15
    )


def test_filter_chain_covers_end_of_long_text(spark, ranks):
    text = TextGenerator(16).prose(12_000)
    full_row, truncated_row = collect_rows(
        documents(spark, [text, text[:-300]]).select(digest("text", ranks))
    )
    assert (
        len(full_row[0]) > 50 * fingerprints.FILTER_BYTES and full_row != truncated_row
    )
    assert (
        min(
            compute_similarities(
                spark, ranks, [(text, text[-3_000:]), (text[-3_000:], text)]
            )
        )
        > 0.45
    )


def test_similarity_handles_short_empty_and_null_texts(spark, ranks):
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, ""),
        ("", "one"),
        ("one", "two"),
    ]
    assert compute_similarities(spark, ranks, pairs) == [1] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [0, 0]


def test_compare_versions_matches_separate_digest_and_similarity_calls(spark, ranks):
    texts = [*TEXTS, *EDGE_CASE_TEXTS]
    versions_df = create_df(
        spark,
        "a string, b string, c string",
        zip(texts, texts[1:], [text and text[40:] for text in texts]),
    )
    digests = [digest(column, ranks) for column in "abc"]
    expected_columns = array(*digests), array(
        *[digest_similarity(digests[0], other) for other in digests[1:]]
    )
    actual_df = versions_df.select(
        compare_versions(ranks, *"abc").alias("result")
    ).select("result.*")
    assert collect_rows(actual_df) == collect_rows(
        versions_df.select(*expected_columns)
    )
