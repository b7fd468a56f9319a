"""Pipeline that converts raw documents into token ids for language model training.

Each stage consumes the output of the previous one, and all stages except the last preserve the input schema.
Null text is treated as empty: it is scored normally, is never flagged as a duplicate or as contaminated, and
produces no tokens. The second stage deduplicates repeated rows. Extra columns pass through regardless of their
names or values, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.llm.bpe import BytePairCodec
from eventweir.llm.decontamination import drop_contaminated
from eventweir.llm.jaccard import drop_near_duplicates
from eventweir.llm.passages import drop_repeated_passages
from eventweir.llm.pretokens import tokenizer_file
from eventweir.llm.quality import drop_low_quality
from eventweir.llm.queries import RANKS_FILE, quality_model, read_table
from eventweir.workspace import ScratchTables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranking model trained on the `documents` and `labels` tables in `sf_dir`."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% similarity of five-word shingles and keep the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 50 or more words from all but their first document, and update `n_chars`."""
    return drop_repeated_passages(docs, length_column="n_chars")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and the SHA-256 digest of the decoded text."""
    encoded_df = BytePairCodec(spark, tokenizer_file(RANKS_FILE)).encode(
        docs, round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchTables() as scratch:
        for stage_index, (_, stage) in enumerate(STAGES):
            previous_df, docs = docs, scratch.write(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(previous_df)
        return scratch.keep(docs)
