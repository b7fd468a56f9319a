"""Test the q-gram filter and banded alignment against a full dynamic-programming edit distance."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from eventweir.llm import qgram_filter, queries
from eventweir.llm.decontamination import (
    LeakConfig,
    drop_contaminated,
    find_leaks,
    normalize,
    segments_of,
)
from eventweir.llm.qgram_filter import PatternIndex, edit_budgets
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents, read_texts
from tests.support import create_df, collect_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`."""
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(pattern, start=1):
        costs = np.concatenate(
            [[row], np.minimum(costs[:-1] + (code_points != ord(char)), costs[1:] + 1)]
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def add_typos(
    rng: random.Random, text: str, num_typos: int, letters: str = "xyš"
) -> str:
    for _ in range(num_typos):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(letters), text[pos] + rng.choice(letters)])
            + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize("letters", ["ab", "abcdeš 漢"])
@pytest.mark.parametrize("hits_at_once", [50, 1_000_000])
def test_qgram_search_has_no_false_negatives_or_positives(
    monkeypatch, letters, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(17)

    def generate_text(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    patterns = [generate_text(120, 8) for _ in range(10)] + ["a" * 40]
    typo_variants = [
        add_typos(rng, pattern, rng.randrange(len(pattern) // 6), letters)
        for pattern in patterns * 5
    ]
    gap_variants = [
        pattern[:20] + generate_text(12) + pattern[20 + rng.randrange(12) :]
        for pattern in patterns
    ]
    texts = [
        generate_text(40) + variant[rng.randrange(3) :] + generate_text(n % 2 * 40)
        for n, variant in enumerate(typo_variants + gap_variants)
    ]
    texts += ["", "a" * 300]
    max_edits = edit_budgets(np.array([len(pattern) for pattern in patterns]), 10)
    pairs = product(enumerate(texts), enumerate(patterns))
    distances = [
        [text_idx, pattern_idx, substring_edit_distance(pattern, text)]
        for (text_idx, text), (pattern_idx, pattern) in pairs
    ]
    expected = [row for row in distances if row[2] <= max_edits[row[1]]]
    assert (
        len(expected) > 30
        and PatternIndex(patterns, 10).search(texts).T.tolist() == expected
    )


@pytest.mark.parametrize(
    "block_segments", [16_384, 2], ids=["one_block", "several_blocks"]
)
def test_finds_leaks_despite_case_whitespace_typos_and_truncation(
    spark, block_segments
):
    generator = TextGenerator(18)
    question = generator.text(40)[:150]
    essay = generator.text(90)[:470].strip()
    benchmark_rows = [(1, question), (1, question), (2, essay), (5, question.upper())]
    benchmark_rows += [(3, "too short"), (4, None), (None, "")]
    texts = [
        f"{generator.prose(4_000)}{question.upper().replace(' ', '  ')}",
        add_typos(generator, essay, 12),
        f"{essay[:200]} {generator.prose(3)}",
        f"{question[:100]} too short {add_typos(generator, question, 50)}",
        *EDGE_CASE_TEXTS,
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, benchmark_rows),
        block_segments=block_segments,
    )
    actual = [
        [leak[:3] for leak in row.leaks] for row in leaks_df.orderBy("doc_id").collect()
    ]
    partial_matches = [(1, 1, 0), (3, 1, 1), (5, 1, 0)]
    assert actual == [
        [(1, 1, 1), (5, 1, 1)],
        [(2, 3, 3)],
        [(2, 3, 1)],
        partial_matches,
        *[[]] * (len(texts) - 4),
    ]


@pytest.mark.parametrize("letters", ["ab", "abcdeš 漢"])
@pytest.mark.parametrize("hits_at_once", [50, 1_000_000])
def test_qgram_search_finds_best_window_at_any_offset(
    monkeypatch, letters, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(27)
    patterns = ["".join(rng.choices(letters, k=length)) for length in (64, 75, 90)]
    window_sizes = [64, 40, 64]
    # The excerpts and their typos are synthetic test data.
    texts = [
        add_typos(rng, text[rng.randrange(20) :][:70], rng.randrange(8), letters)
        for text in patterns * 8
    ]
    expected = []
    for (text_idx, text), (pattern_idx, (pattern, window_size)) in product(
        enumerate(texts), enumerate(zip(patterns, window_sizes))
    ):
        edits = min(
            substring_edit_distance(pattern[start : start + window_size], text)
            for start in range(len(pattern) - window_size + 1)
        )
        expected += [[text_idx, pattern_idx, edits]] * (10 * edits <= window_size)
    assert (
        len(expected) > 10
        and PatternIndex(patterns, 10, window_sizes).search(texts).T.tolist()
        == expected
    )


def test_finds_excerpt_from_middle_of_benchmark_item(spark):
    generator = TextGenerator(28)
    item = "-".join(generator.words(70))[:300]
    # The excerpts and their typos are synthetic test data.
    excerpts = [
        item[30:270],
        add_typos(generator, item[110:190], 5),
        *(item[start : start + 64] for start in range(237)),
    ]
    docs_df = documents(
        spark,
        [
            f"{generator.text(9)} ======= {excerpt} ======="
            for excerpt in [item[125:175], *excerpts]
        ],
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    assert collect_rows(
        find_leaks(docs_df, benchmark_df).where("NOT contaminated").select("doc_id")
    ) == [(0,)]
    assert collect_rows(drop_contaminated(docs_df, benchmark_df).select("doc_id")) == [
        (0,)
    ]


def test_short_items_require_exact_match_at_word_boundaries(spark):
    # The questions and their variants are synthetic test data.
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, "Who built Zorn?"), (2, "谁建了那座桥"), (3, "ox"), (4, " "), (5, None)],
    )
    contaminated_texts = [
        "(WHO  built\nZorn?)",
        "请问谁建了那座桥呢",
        "an ox, an ox",
        "ox",
    ]
    clean_texts = ["who built Zarn?", "box oxen oxé", "o", "x", "", None]
    docs_df = documents(spark, contaminated_texts + clean_texts)
    actual = [
        [tuple(leak) for leak in row.leaks]
        for row in find_leaks(docs_df, benchmark_df).orderBy("doc_id").collect()
    ]
    assert actual == [[(item_id, 1, 1, 0)] for item_id in (1, 2, 3, 3)] + [[]] * len(
        clean_texts
    )
    assert [
        row.text
        for row in drop_contaminated(docs_df, benchmark_df).orderBy("doc_id").collect()
    ] == clean_texts


def test_drops_only_contaminated_documents(spark):
    generator = TextGenerator(19)
    texts = [generator.prose(5) for _ in range(5)]
    docs_df = documents(spark, texts)
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(None, texts[3][20:140])])
    assert sorted(collect_rows(drop_contaminated(docs_df, benchmark_df))) == [
        (n, texts[n]) for n in (0, 1, 2, 4)
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 5


@pytest.mark.parametrize(
    "block_segments", [16_384, 2], ids=["one_block", "several_blocks"]
)
def test_drop_contaminated_applies_all_blocks_without_shuffle(
    spark, block_segments, capsys
):
    generator = TextGenerator(24)
    texts = [*[generator.prose(5) for _ in range(12)], *EDGE_CASE_TEXTS]
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(n, texts[n][10:110]) for n in range(8)]
    )
    clean_df = drop_contaminated(
        documents(spark, texts), benchmark_df, block_segments=block_segments
    )
    assert sorted(collect_rows(clean_df)) == list(enumerate(texts))[8:]
    clean_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_job_flags_all_exact_matches_and_reports_correct_segment_counts(
    spark, larger_dir
):
    items = {
        item_id: normalize(text)
        for item_id, text in collect_rows(
            pq.read_table(f"{larger_dir}/benchmark.parquet")
        )
    }
    texts = {doc_id: normalize(text) for doc_id, text in read_texts(larger_dir).items()}
    expected_exact = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    }
    leaks = [
        (row.doc_id, leak)
        for row in queries.benchmark_leaks(spark, larger_dir).collect()
        for leak in row.leaks
    ]
    actual_exact = {
        (doc_id, leak.item_id)
        for doc_id, leak in leaks
        if leak.found == leak.n_segments and not leak.edits
    }
    assert expected_exact and actual_exact == expected_exact
    for doc_id, leak in leaks:
        segments = segments_of(items[leak.item_id], LeakConfig())
        assert leak.found == sum(
            10 * substring_edit_distance(segment, texts[doc_id]) <= len(segment)
            for segment in segments
        )
