"""Edge-case tests for every operator and stage: nulls, duplicate rows and IDs, column name conflicts, empty input."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from eventweir.llm import queries
from tests.llm.texts import DOCUMENTS_SCHEMA, TextGenerator
from tests.support import create_df, collect_rows

CONFLICTING_COLUMNS = (
    "key row count size digest shingle score strength accepted component passages remainder ids start end source"
    " n_tokens first_text _key_hash _lane a.b"
).split()


def wrap_stage_as_job(stage):
    return lambda spark, data_dir: stage(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )


REPORT_JOBS = {
    job.__name__: job
    for job in (
        queries.bpe_round_trip,
        queries.copy_groups,
        queries.document_licenses,
        queries.backoff_perplexities,
        queries.quality_scores,
        queries.token_counts,
        queries.deduplicated_passages,
        queries.benchmark_leaks,
        queries.similarity_digests,
    )
} | {"tokenization": wrap_stage_as_job(corpus_pipeline.tokenize)}
FILTER_JOBS = {
    name: wrap_stage_as_job(stage) for name, stage in corpus_pipeline.STAGES[:-1]
}


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    generator = TextGenerator(21)
    duplicate_text, first_text, second_text, null_id_text = (
        generator.prose(15) for _ in range(4)
    )
    empty_rows = [(1, None), (2, ""), (None, None)]
    return [
        *empty_rows,
        (3, duplicate_text),
        (3, duplicate_text),
        (4, first_text),
        (4, second_text),
        (None, null_id_text),
        (None, duplicate_text),
        (-5, "a b"),
    ]


@pytest.fixture(scope="module")
def results(
    spark, sample_dir, odd_rows, tmp_path_factory
) -> dict[tuple[str, str], Future]:
    """Run every job on the edge-case and empty tables. Jobs run concurrently because each leaves cores idle."""
    # The last text intentionally contains invalid UTF-8.
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, odd_rows).union(
        spark.sql("SELECT 6L, string(X'61FF62')")
    )
    docs_df = docs_df.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    )
    data_dirs = {}
    for dataset, df in {"odd": docs_df, "empty": docs_df.limit(0)}.items():
        data_dirs[dataset] = tmp_path_factory.mktemp(dataset)
        df.write.parquet(str(data_dirs[dataset] / "documents.parquet"))
        for table in ("labels.parquet", "benchmark.parquet"):
            (data_dirs[dataset] / table).symlink_to(f"{sample_dir}/{table}")

    def run_job(name: str, dataset: str) -> pa.Table:
        return (REPORT_JOBS | FILTER_JOBS)[name](
            spark, str(data_dirs[dataset])
        ).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (name, dataset): pool.submit(run_job, name, dataset)
            for name in REPORT_JOBS | FILTER_JOBS
            for dataset in data_dirs
        }


def get_rows_by_doc_id(table: pa.Table, doc_id: int | None) -> list[dict]:
    return [row for row in table.to_pylist() if row.pop("doc_id") == doc_id]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_returns_one_row_per_input_row(results, odd_rows, name):
    table = results[name, "odd"].result()
    assert Counter(table["doc_id"].to_pylist()) == Counter(
        [6, *[doc_id for doc_id, _ in odd_rows]]
    )
    first_row, duplicate_row = get_rows_by_doc_id(table, 3)
    assert first_row == duplicate_row


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_null_text_is_treated_as_empty(results, name):
    table = results[name, "odd"].result()
    table = table.drop_columns(
        [*{"text", "held_out", "component_id"}.intersection(table.column_names)]
    )
    assert get_rows_by_doc_id(table, 1) == get_rows_by_doc_id(table, 2)


@pytest.mark.parametrize("name", FILTER_JOBS)
def test_filter_preserves_extra_columns(results, name):
    table = results[name, "odd"].result()
    assert table.column_names == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert set(collect_rows(table.select(CONFLICTING_COLUMNS))) == {
        tuple(CONFLICTING_COLUMNS)
    }


@pytest.mark.parametrize("name", REPORT_JOBS | FILTER_JOBS)
def test_empty_input_produces_same_schema(results, name):
    empty_table = results[name, "empty"].result()
    edge_case_table = results[name, "odd"].result()
    assert (
        empty_table.num_rows == 0
        and empty_table.schema.types == edge_case_table.schema.types
        and empty_table.column_names == edge_case_table.column_names
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(results, odd_rows):
    def count_output_ids(name: str) -> Counter:
        return Counter(results[name, "odd"].result()["doc_id"].to_pylist())

    input_id_counts = Counter([6, *[doc_id for doc_id, _ in odd_rows]])
    assert input_id_counts - count_output_ids("near_duplicates") == Counter([3, None])
    assert input_id_counts - count_output_ids("repeated_passages") == Counter([None])
    assert input_id_counts == count_output_ids("decontamination")
    null_id_rows = get_rows_by_doc_id(results["copy_groups", "odd"].result(), None)
    assert Counter(row["component_id"] for row in null_id_rows) == {3: 1, None: 2}


def test_invalid_utf8_is_counted_as_replacement_character(results):
    assert get_rows_by_doc_id(results["token_counts", "odd"].result(), 6)[0][
        "n_bytes"
    ] == len("a\ufffdb".encode())
