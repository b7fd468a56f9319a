"""Score documents with a Stupid Backoff language model, using joins instead of in-memory lookups.

The model has one count table per n-gram order, partitioned by n-gram hash. Documents are exploded into
n-grams and joined to those tables, and the word scores are summed per document. A word's score is the count of
the longest known n-gram ending at that word, divided by the count of its context and multiplied by `alpha` for
each backoff step. See Brants et al., "Large Language Models in Machine Translation" (2007).

One row per n-gram would make the shuffle several times larger than the corpus. Instead, the distinct n-grams
for each document block and partition are shuffled as a single row of arrays, and only counts are shuffled back.
Block and partition counts both grow with the corpus, so the arrays shrink, at worst to one n-gram per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from eventweir.llm.batches import map_slices
from eventweir.llm.corpus import Corpus
from eventweir.llm.ragged import Ragged, from_lists, ranges
from eventweir.llm.words import ngrams, word_hashes
from eventweir.operators.records import union_all
from eventweir.workspace import ScratchTables

# Target text size per document block.
BLOCK_BYTES = 2 * 2**20
# Size of a count table partition, in blocks' worth of n-grams. Counting needs far less memory than scoring.
_BLOCKS_PER_BUCKET = 4


@dataclass(frozen=True)
class NgramCounts:
    """An n-gram language model stored as count tables.

    Attributes:
        tables: One table per order (1, 2, ...), with one row per `bucket` of ascending `grams` and their `counts`.
        buckets: The number of equal-width hash ranges used for partitioning.
        words: The total number of words in the corpus.
    """

    tables: Sequence[DataFrame]
    buckets: int
    words: int


def count_ngrams(
    docs: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
) -> NgramCounts:
    """Count all n-grams of up to `order` words across all documents."""
    with ScratchTables() as scratch:
        model = _count(
            *_pack_blocks(Corpus(docs), block_bytes, scratch), order, 1, scratch
        )
        for table in model.tables:
            scratch.keep(table)
        return model


def score_with_model(
    docs: DataFrame,
    model: NgramCounts,
    alpha: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_score` (natural log), `perplexity` and `n_backoffs` for each row.

    Words at the start of a document use the available context without a penalty. An out-of-vocabulary word backs
    off one extra step, to a count of 1. A document with no words has a `log_score` of 0 and a null `perplexity`.
    """
    corpus = Corpus(docs)
    with ScratchTables() as scratch:
        blocks_df, n_blocks = _pack_blocks(corpus, block_bytes, scratch)
        return corpus.report(
            _score_blocks(blocks_df, n_blocks, model, alpha, False, scratch)
        )


def score_leave_one_out(
    docs: DataFrame, order: int = 3, alpha: float = 0.4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like `score_with_model`, but score each document against a model built from all other documents.

    A model trained on the document itself would contain all its n-grams and never back off. Copies count as
    other documents, so they score well; deduplicate first to avoid this.
    """
    corpus = Corpus(docs)
    with ScratchTables() as scratch:
        blocks_df, n_blocks = _pack_blocks(corpus, block_bytes, scratch)
        # Singleton n-grams appear in no other document, so pruning them does not affect the scores.
        model = _count(blocks_df, n_blocks, order, 2, scratch)
        return corpus.report(
            _score_blocks(blocks_df, n_blocks, model, alpha, True, scratch)
        )


def _pack_blocks(
    corpus: Corpus, block_bytes: int, scratch: ScratchTables
) -> tuple[DataFrame, int]:
    """Pack texts into blocks identified by their first key, materialized so that all readers see the same blocks."""

    def pack_block(batch: pa.RecordBatch) -> list:
        return [
            batch["key"][:1],
            *[
                pa.ListArray.from_arrays([0, len(batch)], column)
                for column in batch.columns
            ],
        ]

    schema = "block bigint, keys array<bigint>, texts array<string>"
    return scratch.measure(
        map_slices(corpus.texts, pack_block, schema, size=block_bytes)
    )


def _bucket_count(n_blocks: int) -> int:
    return max(math.ceil(n_blocks / _BLOCKS_PER_BUCKET), 1)


def _count(
    blocks_df: DataFrame,
    n_blocks: int,
    order: int,
    min_count: int,
    scratch: ScratchTables,
) -> NgramCounts:
    if order < 1:
        raise ValueError("order must be at least 1")

    def aggregate_counts(bucket_rows: pa.Table) -> pa.Table:
        grams = from_lists(bucket_rows["grams"]).values
        sort_indices, is_group_start = _argsort_hashes(grams)
        counts = np.add.reduceat(
            from_lists(bucket_rows["counts"]).values[sort_indices],
            np.flatnonzero(is_group_start),
            dtype=np.int64,
        )
        grams = grams[sort_indices[is_group_start]]
        is_frequent = counts >= min_count
        return pa.table(
            {
                "bucket": bucket_rows["bucket"][:1],
                "grams": [grams[is_frequent]],
                "counts": [counts[is_frequent]],
                "total": [counts.sum()],
            }
        )

    def build_count_table(n: int) -> tuple[DataFrame, int]:
        schema = (
            "bucket bigint, grams array<bigint>, counts array<bigint>, total bigint"
        )
        by_bucket = _count_block_ngrams(blocks_df, n, n_buckets).groupBy("bucket")
        return scratch.measure(
            by_bucket.applyInArrow(aggregate_counts, schema), "sum(total)"
        )

    n_buckets = _bucket_count(n_blocks)
    tables, totals = zip(*map(build_count_table, range(1, order + 1)))
    return NgramCounts(tables, n_buckets, totals[0])


def _count_block_ngrams(blocks_df: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Return one row per `block` and `bucket`, with distinct `grams` in ascending order and their block `counts`."""

    def count_block(block: pa.RecordBatch) -> list:
        grams, counts = np.unique(
            _ngram_hashes(word_hashes(block["texts"].flatten()), n).values,
            return_counts=True,
        )
        bucket_ids, starts = np.unique(
            ((grams >> 32) + 2**31) * n_buckets >> 32, return_index=True
        )
        offsets = np.append(starts, len(grams))
        block_ids = np.repeat(block["block"].to_numpy(), len(bucket_ids))
        return [
            block_ids,
            bucket_ids,
            Ragged(grams, offsets).to_arrow(),
            Ragged(counts, offsets).to_arrow(),
        ]

    schema = "block bigint, bucket bigint, grams array<bigint>, counts array<int>"
    return map_slices(
        blocks_df.select("block", "texts"), count_block, schema, by="texts", size=0
    )


def _ngram_hashes(words: Ragged, n: int) -> Ragged:
    grams = ngrams(words, n)
    return Ragged(grams.values.view(np.int64), grams.offsets)


def _lookup_counts(
    ngrams_df: DataFrame, counts_df: DataFrame, n_salts: int
) -> DataFrame:
    """Left join within each bucket, replacing `grams` with their `counts` from `counts_df`, or 0 if unmatched."""

    def join_bucket(query_rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        grams = from_lists(query_rows["grams"])
        model_grams = from_lists(model_rows["grams"]).values
        indices = np.searchsorted(model_grams, grams.values)
        counts = np.append(from_lists(model_rows["counts"]).values, 0)[indices] * (
            np.append(model_grams, 0)[indices] == grams.values
        )
        return query_rows.select(["block", "bucket"]).append_column(
            "counts", Ragged(counts, grams.offsets).to_arrow()
        )

    salted_ngrams_df = ngrams_df.selectExpr(
        "block", "bucket", "grams", f"pmod(hash(block), {n_salts}) AS lane"
    )
    replicated_counts_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS lane"
    )
    cogrouped = salted_ngrams_df.groupBy("bucket", "lane").cogroup(
        replicated_counts_df.groupBy("bucket", "lane")
    )
    return cogrouped.applyInArrow(
        join_bucket, "block bigint, bucket bigint, counts array<bigint>"
    )


def _score_blocks(
    blocks_df: DataFrame,
    n_blocks: int,
    model: NgramCounts,
    alpha: float,
    leave_one_out: bool,
    scratch: ScratchTables,
) -> DataFrame:
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    order = len(model.tables)
    corpus_word_count = model.words
    # If the input is larger than the model, salt the join and replicate model buckets to keep task size constant.
    n_salts = math.ceil(_bucket_count(n_blocks) / model.buckets)
    joined_dfs = [
        scratch.write(
            _lookup_counts(
                _count_block_ngrams(blocks_df, n, model.buckets),
                model.tables[n - 1],
                n_salts,
            )
        ).withColumn("n", lit(n))
        for n in range(order, 0, -1)
    ]
    if leave_one_out:
        scratch.release(*model.tables)

    def score_block(block: pa.Table, count_rows: pa.Table) -> pa.Table:
        words = word_hashes(block["texts"].combine_chunks().flatten())
        count_rows = count_rows.sort_by("bucket")
        counts = []
        for n in range(1, order + 1):
            distinct_gram_counts = from_lists(
                count_rows["counts"].filter(count_rows["n"].to_numpy() == n)
            ).values
            counts.append(
                _counts_by_position(
                    _ngram_hashes(words, n), distinct_gram_counts, leave_one_out
                )
            )
        log_scores, backoffs = _word_scores(
            words, counts, corpus_word_count - leave_one_out * words.lengths, alpha
        )
        doc_indices = words.row_numbers()
        return pa.table(
            {
                "key": from_lists(block["keys"]).values,
                "n_words": words.lengths,
                "log_score": np.bincount(doc_indices, log_scores, len(words)).astype(
                    float
                ),
                "n_backoffs": np.bincount(doc_indices, backoffs, len(words)).astype(
                    np.int64
                ),
            }
        )

    by_block = blocks_df.groupBy("block").cogroup(
        union_all(joined_dfs).groupBy("block")
    )
    scores_df = by_block.applyInArrow(
        score_block, "key bigint, n_words bigint, log_score double, n_backoffs bigint"
    )
    perplexity_expr = "exp(try_divide(-log_score, n_words)) AS perplexity"
    return scratch.keep(
        scratch.write(
            scores_df.selectExpr(
                "key", "n_words", "log_score", perplexity_expr, "n_backoffs"
            )
        )
    )


def _counts_by_position(
    grams: Ragged, distinct_gram_counts: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Map the counts of a block's distinct n-grams, given in ascending hash order, back to each occurrence."""
    sort_indices, is_group_start = _argsort_hashes(grams.values)
    counts = distinct_gram_counts[np.cumsum(is_group_start) - 1]
    if leave_one_out:
        is_group_start |= np.diff(grams.row_numbers()[sort_indices], prepend=0) != 0
        in_doc_counts = np.diff(
            np.flatnonzero(is_group_start), append=len(sort_indices)
        )
        counts -= np.repeat(in_doc_counts, in_doc_counts)
    position_counts = np.empty_like(counts)
    position_counts[sort_indices] = counts
    return position_counts


def _argsort_hashes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable ascending sort indices for the hashes, and a mask marking the start of each group of equal hashes.

    Packing the high bits and index into one integer and sorting that is much faster than a direct argsort.
    The follow-up argsort only has to resolve rare ties in the high bits.
    """
    index_bits = len(grams).bit_length()
    sort_indices = np.sort(
        grams >> index_bits << index_bits | np.arange(len(grams))
    ) & (2**index_bits - 1)
    sorted_hashes = grams[sort_indices]
    tiebreak_indices = np.argsort(sorted_hashes, kind="stable")
    sorted_hashes = sorted_hashes[tiebreak_indices]
    is_group_start = np.ones(len(grams), bool)
    is_group_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sort_indices[tiebreak_indices], is_group_start


def _word_scores(
    words: Ragged,
    counts: list[np.ndarray],
    corpus_word_counts: np.ndarray,
    alpha: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log score and backoff count, using the highest-order known n-gram."""
    ratios = np.repeat(1 / np.maximum(corpus_word_counts, 1), words.lengths)
    context_counts = np.repeat(corpus_word_counts, words.lengths)
    matched_orders = np.zeros(len(ratios), np.int64)
    for n, gram_counts in enumerate(counts, start=1):
        is_known = gram_counts > 0
        starts = ranges(
            words.offsets[:-1], np.maximum(words.lengths - n + 1, 0)
        ).values[is_known]
        ratios[starts + n - 1] = gram_counts[is_known] / context_counts[starts]
        matched_orders[starts + n - 1] = n
        context_counts[starts] = gram_counts[is_known]
    backoffs = (
        np.minimum(
            ranges(np.ones(len(words), np.int64), words.lengths).values, len(counts)
        )
        - matched_orders
    )
    return np.log(ratios) + backoffs * math.log(alpha), backoffs
