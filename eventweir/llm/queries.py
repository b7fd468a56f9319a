"""Jobs that run each corpus operator on a folder of Parquet tables with production settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, sha2, size

from eventweir.llm.backoff import score_leave_one_out
from eventweir.llm.bpe import BytePairCodec
from eventweir.llm.decontamination import find_leaks
from eventweir.llm.fingerprints import digest, entropy_ranks
from eventweir.llm.jaccard import SimilarityConfig, near_duplicate_groups
from eventweir.llm.licenses import scan_licenses
from eventweir.llm.passages import cut_repeated_passages
from eventweir.llm.pretokens import tokenizer_file
from eventweir.llm.quality import QualityModel, score_quality, train_ranking
from eventweir.llm.token_counts import TokenCounter
from eventweir.llm.urls import Rule, classify_urls

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1_024
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(words=4, percent=85)
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sql_statement(job: str) -> str:
    """Load a job's equivalent DuckDB SQL query, which reads from views named after the tables."""
    return Path(__file__).with_name(f"{job}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Flag the third of the documents whose labels are held out for evaluation."""
    return expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on a folder's documents, excluding held-out labels."""
    labels = read_table(spark, folder, "labels").where(~is_held_out())
    return train_ranking(read_table(spark, folder, "documents"), labels)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, hashing the token ids and decoded text to verify a lossless round trip."""
    codec = BytePairCodec(spark, tokenizer_file(RANKS_FILE, tokenizer_dir))
    return codec.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are near-duplicates of each other, directly or transitively."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and license declarations in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def backoff_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return score_leave_one_out(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in every document, and flag documents that exceed the context window."""
    counter = TokenCounter(spark, tokenizer_file(TOKENIZER_FILE, tokenizer_dir))
    counts = counter.count(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence and reporting what was removed."""
    return cut_repeated_passages(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked based on its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def similarity_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity digest for every document, comparable with other digests from the same table."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", digest("text", entropy_ranks(docs)).alias("digest"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items quoted in each document."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
