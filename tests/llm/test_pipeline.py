"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from eventweir.operators import joins
from tests.llm.texts import TextGenerator
from tests.support import create_arrow_table, collect_rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
JUNK, COPY, NEAR_COPY, QUOTING, LEAKING = range(100, 105)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict[int, str], dict[int, str]]:
    """Return the data directory, input texts and expected clean texts. Every fifth labeled text is low quality."""
    generator = TextGenerator(20)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = {
        n: generator.prose(generator.randint(12, 40)) if n % 5 else generator.junk(200)
        for n in range(100)
    }
    prefix = generator.prose(20)
    suffix = generator.prose(20)
    benchmark_text = generator.prose(3)
    clean_texts = {n: text for n, text in texts.items() if n % 5} | {
        QUOTING: f"{prefix} {suffix}"
    }
    texts |= {
        JUNK: generator.junk(150),
        COPY: texts[1],
        NEAR_COPY: generator.reworded(texts[2], 1),
        QUOTING: f"{prefix} {' '.join(texts[3].split()[10:70])} {suffix}",
        LEAKING: f"{generator.prose(10)} {benchmark_text} {generator.prose(10)}",
    }
    tables = {
        "documents": create_arrow_table(
            CORPUS_SCHEMA,
            [(n, text, "xx", None, len(text)) for n, text in texts.items()],
        ),
        "labels": create_arrow_table(
            "doc_id bigint, quality bigint", [(n, int(n % 5 > 0)) for n in range(100)]
        ),
        "benchmark": create_arrow_table(
            "item_id bigint, text string", [(0, benchmark_text)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir), texts, clean_texts


def test_each_stage_affects_only_its_target_documents(spark, planted, tmp_path):
    data_dir, texts, clean_texts = planted
    docs_df, changed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        previous_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == previous_df.dtypes
        changed_ids[name] = {
            row[0]
            for row in set(collect_rows(previous_df)) - set(collect_rows(docs_df))
        }
    assert changed_ids == {
        "quality": {*range(0, 100, 5), JUNK},
        "near_duplicates": {COPY, NEAR_COPY},
        "repeated_passages": {QUOTING},
        "decontamination": {LEAKING},
    }
    assert sorted(collect_rows(docs_df)) == [
        (n, text, "xx", None, len(text)) for n, text in clean_texts.items()
    ]


def test_tokens_decode_to_clean_texts_with_zero_broadcast_threshold(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    data_dir, _, clean_texts = planted
    tokenized_df = corpus_pipeline.run(spark, data_dir)
    digests = [
        (n, hashlib.sha256(text.encode()).hexdigest())
        for n, text in clean_texts.items()
    ]
    assert (
        sorted(collect_rows(tokenized_df.select("doc_id", "decoded_sha256"))) == digests
    )
    assert tokenized_df.where("n_tokens = 0 OR n_tokens != size(ids)").isEmpty()
