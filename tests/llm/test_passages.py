"""Tests for compact min-hash windows and repeated passage detection against brute-force references."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import queries
from eventweir.llm.compact_windows import compact_windows
from eventweir.llm.passages import (
    RepeatConfig,
    cut_repeated_passages,
    drop_repeated_passages,
    repeated_passages,
)
from eventweir.llm.ragged import from_lengths
from eventweir.workspace import ScratchTables
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    read_texts,
    build_ngrams,
    tokenize_words,
)
from tests.support import collect_rows


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=14), min_size=1, max_size=3),
    st.integers(1, 5),
)
def test_each_long_subsequence_maps_to_one_window_with_same_min_hash(rows, width):
    hashes = from_lengths(
        np.array(sum(rows, []), np.uint64) << np.uint64(40),
        np.array([len(row) for row in rows]),
    )
    windows = compact_windows(hashes, width).T.tolist()
    for row_start, row_end in zip(hashes.offsets, hashes.offsets[1:]):
        for start, end in (
            (start, end)
            for start in range(row_start, row_end)
            for end in range(start + width, row_end + 1)
        ):
            (pivot,) = (
                pivot
                for left, pivot, right in windows
                if left <= start <= pivot < end <= right
            )
            assert hashes.values[pivot] == hashes.values[start:end].min()


def assert_complete_and_sound(
    texts: dict[int, str | None], passages: list[tuple], config: RepeatConfig
) -> None:
    """Assert that all exact repeats are reported and each reported word is in a window similar to its sources."""
    words_by_doc = {
        doc_id: tokenize_words(text) for doc_id, text in sorted(texts.items())
    }
    seen_ngrams = set()
    reported_positions = {
        (doc_id, position)
        for doc_id, start, end, _ in passages
        for position in range(start, end)
    }
    for doc_id, words in words_by_doc.items():
        ngrams = build_ngrams(words, config.min_words)
        first_positions = {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        for start in (
            n
            for n, ngram in enumerate(ngrams)
            if ngram in seen_ngrams or first_positions[ngram] + config.min_words <= n
        ):
            assert all(
                (doc_id, start + offset) in reported_positions
                for offset in range(config.min_words)
            )
        seen_ngrams.update(ngrams)

    for doc_id, start, end, source_ids in passages:
        assert end - start >= config.min_words and max(source_ids) <= doc_id
        source_shingles = {
            shingle
            for source_id in set(source_ids) - {doc_id}
            for shingle in build_ngrams(words_by_doc[source_id], config.shingle_words)
        }
        doc_shingles = build_ngrams(words_by_doc[doc_id], config.shingle_words)
        first_positions = {
            shingle: n
            for n, shingle in reversed(list(enumerate(doc_shingles)))
            if doc_id in source_ids
        }
        is_shared = [
            shingle in source_shingles
            or first_positions.get(shingle, n) + config.min_words <= n
            for n, shingle in enumerate(doc_shingles)
        ]
        similar_starts = np.flatnonzero(
            np.convolve(is_shared, np.ones(config.width), "valid") >= config.min_shared
        )
        assert set(range(start, end)) <= {
            window_start + offset
            for window_start in similar_starts
            for offset in range(config.min_words)
        }


def test_removes_only_later_occurrences_of_passages_meeting_min_length(spark):
    generator = TextGenerator(9)
    passage, short_passage, (a, b, c, d) = (
        generator.text(50),
        generator.text(49),
        [generator.text(30) for _ in range(4)],
    )
    reformatted = passage.replace("a", "A").replace(" ", "\n  ")
    texts = [
        f"{a} {passage} {b} {short_passage}",
        f" {c}\t{reformatted} \n{d}",
        passage,
        short_passage,
        f"{a} " * 4,
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        collect_rows(cut_repeated_passages(documents(spark, texts)).drop("passages"))
    )
    unchanged_rows = [(n, 0, [], text) for n, text in enumerate(texts)]
    changed_rows = {
        1: (1, 50, [0], f" {c}\t{d}"),
        2: (2, 50, [0], ""),
        4: (4, 60, [4], f"{a} " * 2),
    }
    assert rows == [changed_rows.get(row[0], row) for row in unchanged_rows]
    assert sorted(collect_rows(drop_repeated_passages(documents(spark, texts)))) == [
        (r[0], r[3]) for r in rows if r[0] != 2
    ]


def test_keeps_only_first_occurrence_within_document(spark):
    generator = TextGenerator(26)
    words = generator.words(60)
    other_words = generator.words(90)
    repeated = words + generator.words(10) + words + generator.words(10) + words
    edited = (
        other_words
        + generator.words(10)
        + other_words[:45]
        + generator.words(1)
        + other_words[46:]
    )
    texts = [
        " ".join(repeated),
        " ".join(edited),
        "la " * 99,
        "do " * 100,
        "re " * 3_000,
    ]
    expected = [
        (0, 70, 130, [0]),
        (0, 140, 200, [0]),
        (1, 100, 190, [1]),
        (3, 50, 100, [3]),
        (4, 50, 3_000, [4]),
    ]
    assert sorted(collect_rows(repeated_passages(documents(spark, texts)))) == expected


def test_detects_passages_with_substituted_inserted_or_deleted_words(spark):
    generator, texts = TextGenerator(10), []
    for n in range(90):
        words = generator.words(90)
        edited = words[:45] + generator.words(n % 3) + words[45 + (n % 3 < 2) :]
        texts += [
            " ".join(generator.words(40) + part + generator.words(40))
            for part in (words, edited)
        ]
    passages = collect_rows(repeated_passages(documents(spark, texts)))
    assert_complete_and_sound(dict(enumerate(texts)), passages, RepeatConfig())
    detected_ids = [
        doc_id
        for doc_id, start, end, source_ids in passages
        if end - start >= 85 and source_ids == [doc_id - 1]
    ]
    assert len(detected_ids) >= 0.95 * 90


@pytest.mark.parametrize(
    "repeat",
    [RepeatConfig(), RepeatConfig(min_words=12, shingle_words=3)],
    ids=["fifty", "twelve"],
)
def test_detects_exact_repeats_despite_partial_copies(spark, repeat):
    generator = TextGenerator(11)
    source_words = generator.words(4 * repeat.min_words)

    def sample_excerpt() -> list[str]:
        start = generator.randrange(len(source_words))
        return source_words[
            start : start
            + generator.randint(repeat.min_words // 2, repeat.min_words * 5 // 4)
        ]

    texts = [
        " ".join(
            generator.words(3)
            + sample_excerpt()
            + generator.words(n % 3)
            + sample_excerpt()
        )
        for n in range(150)
    ]
    texts += [
        "la " * 70,
        "la " * 700,
        "tic tac " * 90,
        "tac tic " * 40,
        texts[0] * 3,
        texts[0] * 2,
    ]
    passages = collect_rows(repeated_passages(documents(spark, texts), repeat))
    assert_complete_and_sound(dict(enumerate(texts)), passages, repeat)


def find_near_duplicate_positions(
    texts: list[str], config: RepeatConfig
) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a passage matching an earlier text, allowing word substitutions."""
    postings = defaultdict(list)
    positions_by_alignment = defaultdict(list)
    duplicate_positions = set()
    for doc_id, text in enumerate(texts):
        for position, shingle in enumerate(
            build_ngrams(tokenize_words(text), config.shingle_words)
        ):
            for source_id, source_position in postings[shingle]:
                if source_id < doc_id:
                    positions_by_alignment[
                        doc_id, source_id, source_position - position
                    ].append(position)
            postings[shingle].append((doc_id, position))
    for (doc_id, _, _), positions in positions_by_alignment.items():
        for start in positions:
            window_positions = [
                position
                for position in positions
                if start <= position < start + config.width
            ]
            if (
                len(window_positions) >= config.min_shared
                and window_positions[-1] == start + config.width - 1
            ):
                duplicate_positions.update(
                    (doc_id, start + offset) for offset in range(config.min_words)
                )
    return duplicate_positions


def assert_all_near_duplicates_found(spark, texts: list[str]) -> set[tuple[int, int]]:
    passages = collect_rows(repeated_passages(documents(spark, texts)))
    expected = find_near_duplicate_positions(texts, RepeatConfig())
    reported_positions = {
        (doc_id, position)
        for doc_id, start, end, _ in passages
        for position in range(start, end)
    }
    n_incomplete_docs = len({doc_id for doc_id, _ in expected - reported_positions})
    assert n_incomplete_docs == 0
    assert_complete_and_sound(dict(enumerate(texts)), passages, RepeatConfig())
    return expected


def test_detects_near_duplicates_despite_partial_copies_and_frequent_phrases(spark):
    generator, texts = TextGenerator(25), []
    for n in range(30):
        words = generator.words(60)
        phrases = [words[start : start + 12] for start in range(0, 50, 7)]
        partial_copies = [words[:35], words[25:]] * (40 if n < 3 else 1)
        parts = [
            *phrases,
            *partial_copies,
            words,
            words[:30] + generator.words(1) + words[31:],
        ]
        texts += [
            " ".join(generator.words(30) + part + generator.words(30)) for part in parts
        ]
    assert len(assert_all_near_duplicates_found(spark, texts)) == 30 * 60


def test_document_shingles_are_aggregated_once_across_passes(
    spark, monkeypatch, capsys
):
    generator = TextGenerator(31)
    original_write = ScratchTables.write
    words = generator.words(60)

    def explain_and_write(scratch, df):
        df.explain()
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchTables, "write", explain_and_write)
    parts = [
        *[words[:45], words[15:]] * 12,
        words,
        words[:30] + generator.words(1) + words[31:],
    ]
    texts = [
        " ".join(generator.words(30) + part + generator.words(30)) for part in parts
    ]
    assert len(assert_all_near_duplicates_found(spark, texts)) == 60
    plans = capsys.readouterr().out
    n_passes = plans.count("partial_collect_set(struct(start")
    assert n_passes > 1 and plans.count("partial_collect_list(struct(place") == 1


@pytest.fixture
def written(monkeypatch) -> list[tuple[set[str], list]]:
    """Record the column names and rows of every intermediate table, in write order."""
    tables, original_write = [], ScratchTables.write

    def write_and_record(scratch, df):
        written_df = original_write(scratch, df)
        tables.append((set(written_df.columns), written_df.collect()))
        return written_df

    monkeypatch.setattr(ScratchTables, "write", write_and_record)
    return tables


def test_pass_fetches_only_probed_postings(spark, written):
    generator = TextGenerator(31)
    words = generator.words(60)
    parts = [
        *[words[:45], words[15:]] * 60,
        words,
        words[:30] + generator.words(1) + words[31:],
    ]
    texts = [
        " ".join(generator.words(30) + part + generator.words(30)) for part in parts
    ]
    assert len(assert_all_near_duplicates_found(spark, texts)) == 60
    first_probes_index = next(
        n for n, (columns, _) in enumerate(written) if "companion" in columns
    )
    (_, probes), (_, postings) = written[first_probes_index : first_probes_index + 2]
    assert max(probe.holders for probe in probes) > 60
    assert max(Counter(posting.shingle for posting in postings).values()) < 15


def test_detects_repeats_in_single_word_runs(spark):
    generator = TextGenerator(30)
    words = generator.words(5)
    # Synthetic texts built from runs of a single repeated word.
    texts = [
        "".join(
            f"{word} " * generator.randint(15, 60)
            for word in generator.sample(words, 3)
        )
        for _ in range(40)
    ]
    assert_complete_and_sound(
        dict(enumerate(texts)),
        collect_rows(repeated_passages(documents(spark, texts))),
        RepeatConfig(),
    )


def test_single_word_run_pairs_are_fetched_once_for_all_alignments(spark, written):
    generator = TextGenerator(30)
    words = generator.words(5)
    # Synthetic texts built from runs of a single repeated word.
    texts = [
        "".join(
            f"{word} " * generator.randint(15, 60)
            for word in generator.sample(words, 3)
        )
        for _ in range(20)
    ]
    assert_complete_and_sound(
        dict(enumerate(texts)),
        collect_rows(repeated_passages(documents(spark, texts))),
        RepeatConfig(),
    )
    candidates_by_pass = [
        rows for columns, rows in written if columns & {"shift", "alignments"}
    ]
    assert len(candidates_by_pass) > 1
    for candidates in candidates_by_pass:
        assert len(candidates) == len(
            {(candidate.key, candidate.source) for candidate in candidates}
        )


def test_common_line_after_single_word_run_has_bounded_candidate_fanout(spark, written):
    generator = TextGenerator(32)
    common_line = generator.words(30)
    words = generator.words(6)
    # Synthetic texts built from runs of a single repeated word.
    texts = [f"{word} " * 1_000 for word in words]
    texts += [
        " ".join(generator.words(15) + common_line + generator.words(15))
        for _ in range(400)
    ]
    first_source_id = len(texts)
    texts += [
        " ".join([word] * 40 + generator.words(1) + common_line[1:])
        for word in words[:3]
    ]
    first_target_id = len(texts)
    texts += [
        " ".join([word] * 60 + common_line + generator.words(15)) for word in words
    ]
    passages = collect_rows(repeated_passages(documents(spark, texts)))
    assert_complete_and_sound(dict(enumerate(texts)), passages, RepeatConfig())
    target_passages = sorted(
        passage for passage in passages if passage[0] >= first_target_id
    )
    assert [passage[:3] for passage in target_passages] == [
        (first_target_id + n, 0, 90 if n < 3 else 60) for n in range(6)
    ]
    assert all(first_source_id + n in target_passages[n][3] for n in range(3))
    pairs = {
        (row.key, row.source)
        for columns, rows in written
        if "alignments" in columns
        for row in rows
    }
    assert max(Counter(key for key, _ in pairs).values()) < 100


def test_intermediate_tables_avoid_one_row_per_window_or_shingle(spark, written):
    generator = TextGenerator(33)
    phrases = [generator.words(45) for _ in range(10)]
    texts = [
        " ".join(word for phrase in phrases for word in phrase + generator.words(60))
        for _ in range(20)
    ]
    assert collect_rows(repeated_passages(documents(spark, texts))) == []
    assert max(len(rows) for _, rows in written) <= len(texts) * len(phrases)


def test_detects_frequently_quoted_passage_at_end_of_long_text(spark):
    generator = TextGenerator(12)
    passage = generator.text(60)
    texts = [
        f"{generator.text(80_000)} {passage}",
        *[f"{generator.text(4)} {n} {passage}" for n in range(3_000)],
    ]
    expected = [(n, 5, 65, [0]) for n in range(1, len(texts))]
    passages = collect_rows(repeated_passages(documents(spark, [*texts, texts[0]])))
    assert sorted(passages) == [*expected, (3_001, 0, 80_060, [0])]


def test_job_deduplicates_passages_in_sample_data(spark, larger_dir):
    texts = read_texts(larger_dir)
    rows = queries.deduplicated_passages(spark, larger_dir).collect()
    assert_complete_and_sound(
        texts,
        [(row.doc_id, *passage) for row in rows for passage in row.passages],
        RepeatConfig(),
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        len(tokenize_words(row.text)) + row.n_removed_words
        == len(tokenize_words(texts[row.doc_id]))
        for row in rows
    )
