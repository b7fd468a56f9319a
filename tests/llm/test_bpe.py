"""Test that chunked encoding matches `tiktoken` token IDs and that decoding restores the original bytes."""

from __future__ import annotations

import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventweir.llm import queries
from eventweir.llm.bpe import BytePairCodec
from eventweir.llm.pretokens import (
    SPLIT_PATTERN,
    character_classes,
    pretoken_starts,
    tokenizer_file,
)
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, documents, read_texts
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t'!é😀\u00a0",
    "'s",
    "'ll",
    "'re",
    "'ve",
    "  ",
    "t",
    "d",
    "m",
]


def build_tiktoken_encoding(ranks_file: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_file(ranks_file)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        ranks_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(
    spark,
    texts: list[str | None],
    ranks_file: str = queries.RANKS_FILE,
    **chunk_options: int,
) -> None:
    codec = BytePairCodec(spark, tokenizer_file(ranks_file))
    reference_encoding = build_tiktoken_encoding(ranks_file)
    encoded_df = codec.encode(documents(spark, texts), **chunk_options, round_trip=True)
    expected = [
        (n, reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]
    assert sorted(collect_rows(encoded_df)) == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_pretoken_starts_match_split_pattern(texts):
    starts = pretoken_starts(pa.array(texts), character_classes())
    expected = [
        [match.start() for match in regex.finditer(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert [row.tolist() for row in starts.rows()] == expected


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(8, 8), (37, 12)])
def test_chunking_preserves_token_ids(spark, chunk_chars, overlap_chars):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(200)))
        for _ in range(300)
    ]
    repetitive_texts = [
        "".join(
            fragment * rng.randrange(30)
            for fragment in rng.choices(EDGE_CASE_FRAGMENTS, k=9)
        )
        for _ in range(200)
    ]
    assert_round_trip(
        spark,
        [*EDGE_CASE_TEXTS, *random_texts, *repetitive_texts],
        chunk_chars=chunk_chars,
        overlap_chars=overlap_chars,
    )


def test_round_trip_with_long_texts_and_pretokens_exceeding_chunk_size(spark):
    long_text = TextGenerator(2).prose(8_000)
    assert_round_trip(
        spark,
        [long_text, long_text, "x" * 70_000 + " y", " " * 70_000 + "z", "'s" * 40_000],
    )


def test_round_trip_with_alternate_vocabulary(spark):
    assert_round_trip(spark, EDGE_CASE_TEXTS, "byte_bpe_multi_50k.tiktoken")


def test_split_token_sequence_decodes_to_partial_utf8_bytes(spark):
    token_ids = build_tiktoken_encoding(queries.RANKS_FILE).encode_ordinary("😀")
    slices_df = spark.createDataFrame(
        [(token_ids[:1],), (token_ids[1:],), (None,)], "ids array<int>"
    )
    head_row, tail_row, null_row = collect_rows(
        slices_df.select(
            BytePairCodec(spark, tokenizer_file(queries.RANKS_FILE)).decode("ids")
        )
    )
    assert (
        head_row[0]
        and tail_row[0]
        and head_row[0] + tail_row[0] == "😀".encode()
        and null_row == (b"",)
    )


def test_job_reports_token_id_and_byte_digests(spark, sample_dir):
    reference_encoding = build_tiktoken_encoding(queries.RANKS_FILE)
    expected = []
    for doc_id, text in read_texts(sample_dir).items():
        token_ids = reference_encoding.encode_ordinary(text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(collect_rows(queries.bpe_round_trip(spark, sample_dir)), expected)
