"""Exact Jaccard similarity join on word shingles, using vertical partitioning.

The shingle hash space is range-partitioned into equal-width fragments, which splits each document's
shingle set into segments. The overlap of two documents is computed per fragment and summed per pair,
so no task needs a full set. See Rong et al., "Fast and Scalable Distributed Set Similarity Joins
for Big Data Analytics" (2017). Hashes are 64-bit, and shingles whose hashes collide are treated as equal.

Four optimizations reduce the number of candidate pairs without introducing false negatives:

1. Documents with identical sets form an equivalence class, represented by the one with the minimum key.
2. The first pass reads only the leading fragments and prunes documents with too many unique shingles there
   to reach the threshold. This eliminates most documents at a quarter of the shuffle cost.
3. Remaining pairs are compared only if they share a rare shingle (prefix filtering) and pass overlap bounds.
4. When only groups are needed, documents already in the same connected component are not compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, min_by, struct

from eventweir.llm.batches import map_slices
from eventweir.llm.corpus import Corpus
from eventweir.llm.ragged import Ragged, from_lengths
from eventweir.llm.words import shingle_sets, word_hashes
from eventweir.operators.graph import connected_components
from eventweir.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    prefilter_by_keys,
    skew_join,
)
from eventweir.workspace import ScratchTables

FRAGMENTS = 8
LEADING_FRAGMENTS = 2

# Bit i of a document's parity bitmap is set if an odd number of its shingles hash to bucket i. The Hamming
# distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(8)]
FIRST_PIVOTS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (`words`) and minimum Jaccard similarity (`percent`) for two documents to match.

    A text shorter than `words` words yields one shingle. A text with no words yields none and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def is_met(self, overlap: str, size_sum: str) -> str:
        """Build an integer-only SQL predicate for the threshold, given the overlap and the sum of both set sizes."""
        return f"{100 + self.percent} * ({overlap}) >= {self.percent} * ({size_sum})"


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for every input row.

    `component_id` is the minimum ID in the document's connected component, or its own ID if it has no matches.
    """
    corpus = Corpus(docs)
    members = corpus.report(_find_components(corpus, similarity))
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(members, component_ids, ["component"]).selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, for the first document in each near-duplicate group."""
    corpus = Corpus(docs)
    duplicate_keys = (
        _find_components(corpus, similarity).where("key != component").select("key")
    )
    return (
        corpus.once_each()
        .join(broadcast_if_small(duplicate_keys), "key", "left_anti")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Group documents with identical shingle sets into classes, and find all matching pairs of classes.

    Returns:
        Two DataFrames: `doc_id`, `other_id`, `overlap` and `jaccard` for each matching pair of representatives,
        and `doc_id` and `representative` for every input row. The pair count can grow quadratically with the
        size of a near-duplicate group; use `near_duplicate_groups` if only group membership is needed.
    """
    corpus = Corpus(docs)
    with ScratchTables() as scratch:
        join = _FragmentJoin(corpus, similarity, scratch)
        pairs = scratch.keep(
            join.verify(
                join.candidates(join.postings, join.postings, "key < pivot.key")
            )[0]
        )
        classes = scratch.keep(join.classes).select("key", "representative")
    pairs = corpus.as_ids(corpus.as_ids(pairs, "a"), "b")
    pairs = pairs.selectExpr(
        "a AS doc_id",
        "b AS other_id",
        "overlap",
        "overlap / (sizes - overlap) AS jaccard",
    )
    return pairs, corpus.report(corpus.as_ids(classes, "representative"))


def _find_components(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's `key`, `size` and `component` (the minimum key in its connected component)."""
    with ScratchTables() as scratch:
        join = _FragmentJoin(corpus, similarity, scratch)
        components = join.connect().withColumnRenamed("node", "representative")
        members = skew_join(join.classes, components, ["representative"], "left")
        members = members.selectExpr(
            "key", "size", "coalesce(component, representative) AS component"
        )
        return scratch.keep(scratch.write(members))


class _FragmentJoin:
    """A single similarity join and its materialized intermediate tables.

    Attributes:
        classes: `key`, `size` and `representative` for each document.
        segments: `key`, `fragment` and `shingles` for the representatives that may have a match.
        postings: Inverted index of those representatives' prefix shingles. `rest` is the suffix length: the
            number of shingles in the document from this one onward, in ascending frequency order.
    """

    def __init__(
        self, corpus: Corpus, similarity: SimilarityConfig, scratch: ScratchTables
    ) -> None:
        self._similarity = similarity
        self._scratch = scratch
        leading_segments = scratch.write(
            _build_leading_segments(corpus.texts, similarity.words)
        )
        representatives = leading_segments.groupBy("digest").agg(
            F.min("key").alias("representative")
        )
        classes = skew_join(
            leading_segments.select("key", "size", "digest"),
            representatives,
            ["digest"],
        )
        representative_expr = "if(size = 0, key, representative) AS representative"
        self.classes = scratch.write(
            classes.selectExpr("key", "size", representative_expr)
        )

        candidate_keys = scratch.write(self._linkable(leading_segments))
        scratch.release(leading_segments)
        self.segments = scratch.write(
            _build_segments(corpus.texts_of(candidate_keys), similarity.words)
        )
        prefixes = scratch.write(self._rarest_shingles())
        self._hot_shingles = find_hot_keys(prefixes, ["shingle"])
        self.postings = scratch.write(self._within_reach(prefixes))

    def _linkable(self, leading_segments: DataFrame) -> DataFrame:
        """Return keys of representatives that can still reach the threshold without their unique leading shingles."""
        duplicate_keys = broadcast_if_small(
            self.classes.where("key != representative").select("key")
        )
        deduplicated = leading_segments.join(duplicate_keys, "key", "left_anti")
        by_shingle = deduplicated.select(
            "key", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            count("*").alias("holders"), F.min("key").alias("key")
        ).where("holders = 1")
        representatives = self.classes.where("key = representative AND size > 0")
        counts = representatives.join(
            unique_shingles.groupBy("key").count(), "key", "left"
        )
        return counts.where(
            f"100 * (size - coalesce(count, 0)) >= {self._similarity.percent} * size"
        ).select("key")

    def _rarest_shingles(self) -> DataFrame:
        """Return each set's prefix in ascending frequency order. Matching sets must share a prefix shingle."""
        shingles = self.segments.select("key", explode("shingles").alias("shingle"))
        frequencies = self._scratch.write(
            shingles.groupBy("shingle").count().where("count > 1")
        )
        shared = skew_join(shingles, frequencies, ["shingle"])
        suffix_length_expr = "row_number() OVER (PARTITION BY key ORDER BY count DESC, shingle DESC) AS rest"
        signatures = self.segments.where("fragment = 0").select(
            "key", "size", *_PARITY_COLUMNS
        )
        ranked = shared.selectExpr("key", "shingle", suffix_length_expr).join(
            signatures, "key"
        )
        return ranked.where(f"100L * rest >= {self._similarity.percent} * size")

    def _within_reach(self, prefixes: DataFrame) -> DataFrame:
        """Keep postings whose suffix is long enough to match the smallest document in the same posting list.

        This prunes documents that share a template but too little other content, without pairwise comparisons.
        """
        stats = prefixes.groupBy("shingle").agg(
            F.min("size").alias("smallest"), count("*").alias("holders")
        )
        shared = skew_join(
            prefixes, stats.where("holders > 1"), ["shingle"], hot=self._hot_shingles
        )
        return shared.where(self._similarity.is_met("rest", "size + smallest")).select(
            *prefixes.columns
        )

    def candidates(
        self, postings: DataFrame, pivots: DataFrame, condition: str
    ) -> DataFrame:
        """Join postings to pivots on shingle and return pairs `a < b` that pass `condition` and the overlap bounds."""
        joined = skew_join(
            postings,
            pivots.select("shingle", struct("*").alias("pivot")),
            ["shingle"],
            hot=self._hot_shingles,
        )
        size_sum = "size + pivot.size"
        hamming = " + ".join(
            f"bit_count({name} ^ pivot.{name})" for name in _PARITY_COLUMNS
        )
        # Suffix lengths bound the overlap at a pair's rarest shared shingle, and the pair only needs to be found there.
        can_match = self._similarity.is_met(
            f"least(rest, pivot.rest, ({size_sum} - ({hamming})) div 2)", size_sum
        )
        pair_exprs = ["least(key, pivot.key) AS a", "greatest(key, pivot.key) AS b"]
        return (
            joined.where(condition)
            .where(can_match)
            .selectExpr(*pair_exprs, f"{size_sum} AS sizes")
            .distinct()
        )

    def verify(self, pairs: DataFrame) -> tuple[DataFrame, int]:
        """Sum each pair's overlap across fragments. Return the pairs that meet the threshold and their count."""
        pairs, n_pairs = self._scratch.measure(pairs)
        pair_segments = prefilter_by_keys(
            self.segments, pairs.selectExpr("explode(array(a, b)) AS key"), 2 * n_pairs
        )
        exploded = pairs.selectExpr(
            "*", f"explode(sequence(0, {FRAGMENTS - 1})) AS fragment"
        )
        hot_keys = find_hot_keys(
            exploded.selectExpr("explode(array(a, b)) AS key", "fragment"),
            ["key", "fragment"],
        )
        for side in "ab":
            segments = pair_segments.selectExpr(
                f"key AS {side}", "fragment", f"shingles AS of_{side}"
            )
            exploded = skew_join(exploded, segments, [side, "fragment"], hot=hot_keys)
        overlaps = exploded.groupBy("a", "b", "sizes").agg(
            expr("sum(size(array_intersect(of_a, of_b))) AS overlap")
        )
        return self._scratch.measure(
            overlaps.where(self._similarity.is_met("overlap", "sizes"))
        )

    def connect(self) -> DataFrame:
        """Return the `component` of each matched non-root `node`, without enumerating all pairs in a component.

        Each posting is first compared with one pivot per shingle, the document with the fewest rarer shingles.
        This connects a near-duplicate group in linear time. Documents outside a shingle's largest component
        are then compared with its full posting list. If there are many, progressively larger samples are used
        as pivots until all are covered.
        """
        pivot_agg = min_by(struct("*"), struct(expr("size - rest"), "key")).alias(
            "leader"
        )
        initial_pivots = (
            self.postings.groupBy("shingle").agg(pivot_agg).select("leader.*")
        )
        edges, _ = self.verify(
            self.candidates(self.postings, initial_pivots, "key != pivot.key")
        )
        components = connected_components(edges)
        n_pivots = FIRST_PIVOTS
        while True:
            postings, max_unresolved = self._scratch.measure(
                self._unsettled(components), "max(outsiders)"
            )
            if not max_unresolved:
                return components
            pivots = postings.where(
                f"component != largest AND pmod(xxhash64(key), outsiders) < {n_pivots}"
            )
            edges, n_edges = self.verify(
                self.candidates(postings, pivots, "component != pivot.component")
            )
            if n_edges:
                components = connected_components(
                    edges.select("a", "b").union(components)
                )
            if max_unresolved <= n_pivots:
                return components
            n_pivots *= n_pivots

    def _unsettled(self, components: DataFrame) -> DataFrame:
        """Return postings for shingles that span multiple components.

        `largest` is the shingle's largest component, and `outsiders` counts its postings in all other components.
        """
        labelled = self.postings.join(
            broadcast_if_small(components.withColumnRenamed("node", "key")),
            "key",
            "left",
        )
        labelled = labelled.withColumn("component", coalesce("component", "key"))
        component_counts = labelled.groupBy("shingle", "component").count()
        stats = component_counts.groupBy("shingle").agg(
            expr("max(struct(count, component)).component AS largest"),
            expr("sum(count) - max(count) AS outsiders"),
        )
        return skew_join(
            labelled, stats.where("outsiders > 0"), ["shingle"], hot=self._hot_shingles
        )


def _fragment_ids(shingles: np.ndarray) -> np.ndarray:
    return (shingles // np.uint64(2**64 // FRAGMENTS)).astype(np.int64)


def _build_leading_segments(texts: DataFrame, words: int) -> DataFrame:
    """Compute each document's set `size`, a `digest` of the full set, and its `shingles` in the leading fragments."""

    def process_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(word_hashes(batch["text"]), words)
        leading = Ragged(sets.values.view(np.int64), sets.offsets).where(
            _fragment_ids(sets.values) < LEADING_FRAGMENTS
        )
        return [
            batch["key"],
            sets.lengths,
            list(map(xxhash.xxh3_128_digest, sets.rows())),
            leading.to_arrow(),
        ]

    return map_slices(
        texts,
        process_batch,
        "key bigint, size bigint, digest binary, shingles array<bigint>",
    )


def _build_segments(texts: DataFrame, words: int) -> DataFrame:
    """Build one row per document and fragment, including the `size` and parity bitmap of the full set."""
    n_bits = 64 * len(_PARITY_COLUMNS)

    def process_batch(batch: pa.RecordBatch) -> list:
        sets = shingle_sets(word_hashes(batch["text"]), words)
        row_numbers = sets.row_numbers()
        lengths = np.bincount(
            row_numbers * FRAGMENTS + _fragment_ids(sets.values),
            minlength=len(sets) * FRAGMENTS,
        )
        counts = np.bincount(
            row_numbers * n_bits + sets.values.view(np.int64) % n_bits,
            minlength=len(sets) * n_bits,
        )
        parities = np.packbits(counts % 2).view(np.int64).reshape(len(sets), -1)
        doc_indices, fragment_ids = np.divmod(
            np.arange(len(lengths), dtype=np.int32), FRAGMENTS
        )
        shingles = from_lengths(sets.values.view(np.int64), lengths).to_arrow()
        return [
            batch["key"].take(doc_indices),
            fragment_ids,
            shingles,
            sets.lengths[doc_indices],
            *parities[doc_indices].T,
        ]

    columns = [
        "key bigint, fragment int, shingles array<bigint>, size bigint",
        *[f"{p} bigint" for p in _PARITY_COLUMNS],
    ]
    return map_slices(texts, process_batch, ", ".join(columns))
