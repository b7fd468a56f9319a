"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations

import pyarrow.parquet as pq
import pytest

from eventweir.llm import jaccard, queries
from eventweir.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    build_ngrams,
    run_reference_sql,
    tokenize_words,
)
from tests.support import assert_same_rows, collect_rows


def shingles(text: str | None, length: int) -> frozenset:
    words = tokenize_words(text)
    return frozenset(build_ngrams(words, min(length, len(words))) if words else [])


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(
        [n for n, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def brute_force_groups(
    texts: list[str | None], similarity: SimilarityConfig
) -> list[tuple[int, int, int]]:
    shingle_sets, component_ids = [
        shingles(text, similarity.words) for text in texts
    ], list(range(len(texts)))
    for a, b in brute_force_similar_pairs(shingle_sets, similarity.percent):
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingle_set), component_ids[n])
        for n, shingle_set in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build duplicates, a chain of successive edits, near-threshold variants, and groups that share a template."""
    generator = TextGenerator(4)
    original = generator.text(120)
    template = generator.text(100)
    chain = [generator.text(90)]
    for _ in range(25):
        chain.append(generator.reworded(chain[-1], 1))
    variants = [
        generator.reworded(original, generator.randrange(5)) for _ in range(120)
    ]
    templated_texts = [
        f"{template} {suffix}"
        for suffix in map(generator.text, [4, 9, 12, 16, 25])
        for _ in range(8)
    ]
    templated_texts = [
        f"{text} {generator.text(generator.randrange(3))}" for text in templated_texts
    ]
    boundary_words = generator.words(104)
    boundary_texts = [
        " ".join(boundary_words[:length]) for length in (104, 84, 68, 55, 23, 20)
    ]
    edge_cases = [
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "la " * 9,
        "la " * 500,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = [
        *chain,
        *variants,
        *templated_texts,
        *boundary_texts,
        *edge_cases,
        *[generator.text(40) for _ in range(20)],
    ]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), queries.NEAR_DUPLICATE_SIMILARITY],
    ids=["five_80", "four_85"],
)
def test_groups_match_brute_force_connected_components(
    spark, texts, similarity, monkeypatch
):
    # A low pivot count forces these small groups through every pass that a large group would need.
    monkeypatch.setattr(jaccard, "FIRST_PIVOTS", 4)
    assert_same_rows(
        collect_rows(near_duplicate_groups(documents(spark, texts), similarity)),
        brute_force_groups(texts, similarity),
    )


def test_groups_match_brute_force_when_all_shingles_are_frequent(spark):
    generator = TextGenerator(5)
    similarity = SimilarityConfig(words=1, percent=70)
    vocabulary = generator.words(22)
    texts = [
        " ".join(generator.sample(vocabulary, generator.randint(1, 12)))
        for _ in range(300)
    ]
    assert_same_rows(
        collect_rows(near_duplicate_groups(documents(spark, texts), similarity)),
        brute_force_groups(texts, similarity),
    )


def test_representative_pairs_and_members_cover_all_similar_pairs(spark, texts):
    shingle_sets = [shingles(text, 5) for text in texts]
    representative_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in brute_force_similar_pairs(shingle_sets, 80)
        if representative_ids[a] == a and representative_ids[b] == b
    ]
    pairs_df, members_df = find_similar_pairs(documents(spark, texts))
    assert 0.8 in {pair[3] for pair in expected}
    assert_same_rows(collect_rows(pairs_df), expected)
    assert_same_rows(collect_rows(members_df), enumerate(representative_ids))


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    key_counts = []
    original_candidates = jaccard._FragmentJoin.candidates

    def candidates_spy(join, postings_df, *args):
        key_counts.append(postings_df.select("key").distinct().count())
        return original_candidates(join, postings_df, *args)

    monkeypatch.setattr(jaccard._FragmentJoin, "candidates", candidates_spy)
    generator = TextGenerator(22)
    template = generator.text(104)
    texts = [
        f"{template} {generator.text(12 if n < 3 else generator.randint(14, 20))}"
        for n in range(3_000)
    ]
    duplicates_df = near_duplicate_groups(documents(spark, texts)).where(
        "doc_id != component_id"
    )
    assert sorted(collect_rows(duplicates_df)) == [
        (1, 112, 0),
        (2, 112, 0),
    ] and key_counts == [3]


def test_deduplication_keeps_first_document_per_group(spark):
    generator = TextGenerator(6)
    long_text = generator.text(60_000)
    texts = [
        None,
        long_text,
        "",
        generator.reworded(long_text, 300),
        long_text[: len(long_text) // 2] + generator.text(30_000),
        long_text,
    ]
    assert sorted(collect_rows(drop_near_duplicates(documents(spark, texts)))) == [
        (n, texts[n]) for n in (0, 1, 2, 4)
    ]


def test_job_matches_reference_sql(spark, larger_dir):
    expected = run_reference_sql(
        "copy_groups", documents=pq.read_table(f"{larger_dir}/documents.parquet")
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(collect_rows(queries.copy_groups(spark, larger_dir)), expected)
