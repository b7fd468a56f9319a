"""Count tokens per document without materializing token ids.

Tokens never cross pre-token boundaries, and a corpus has far fewer distinct pre-tokens than occurrences. Each
distinct pre-token is therefore tokenized once, and a document's count is the sum of its pre-token frequencies
weighted by their token counts.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, log2, octet_length
from tokenizers import Tokenizer, pre_tokenizers

from eventweir.llm.batches import map_column, map_slices
from eventweir.llm.corpus import Corpus
from eventweir.llm.pretokens import character_classes, split_at, pretoken_starts
from eventweir.llm.ragged import Ragged
from eventweir.workspace import ScratchTables

# Only pre-tokens up to this length are broadcast, so limiting their count also bounds the broadcast size.
_COMMON_BYTES = 32


class TokenCounter:
    """A token counter matching the `tokenizers` library for byte-level BPE, without inserted tokens or truncation.

    A special token that appears literally in a text counts as a single token.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._specials = _special_tokens(json.loads(tokenizer_json))
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._classes = spark.sparkContext.broadcast(character_classes())

    def count(self, docs: DataFrame, common_pretokens: int = 250_000) -> DataFrame:
        """Return `doc_id`, `n_bytes` and `n_tokens` for every row. Both counts are 0 for an empty or null text.

        Args:
            common_pretokens: Maximum number of pre-tokens to broadcast join, by document frequency. These hot keys
                account for most occurrences; the rest use a shuffle join. This setting does not affect the counts.
        """
        corpus = Corpus(docs)
        with ScratchTables() as scratch:
            vocabulary = scratch.write(self.vocabulary(corpus.texts))
            short_pretokens = vocabulary.where(
                octet_length("pretoken") <= _COMMON_BYTES
            )
            common = short_pretokens.where(
                col("documents") > _frequency_cutoff(short_pretokens, common_pretokens)
            )

            frequencies = self._frequencies(corpus.texts)
            joined = frequencies.join(
                broadcast(common.select("pretoken", "pieces")), "pretoken", "left"
            )
            # Pre-aggregate each document to one subtotal plus its rare pre-tokens before the shuffle.
            rare_pretoken = expr("if(pieces IS NULL, pretoken, NULL) AS rare")
            partials = joined.groupBy("key", rare_pretoken).agg(
                expr("sum(frequency * coalesce(pieces, 1)) AS weight")
            )
            partials = scratch.write(partials)

            rare = partials.join(vocabulary, expr("rare = pretoken")).selectExpr(
                "key", "weight * pieces AS tokens"
            )
            subtotals = (
                partials.where("rare IS NULL")
                .selectExpr("key", "weight AS tokens")
                .unionByName(rare)
            )
            totals = scratch.keep(
                scratch.write(
                    subtotals.groupBy("key").agg(F.sum("tokens").alias("tokens"))
                )
            )
        sizes = corpus.rows.selectExpr(
            "key", "doc_id", "bigint(octet_length(text)) AS n_bytes"
        )
        return sizes.join(totals, "key", "left").selectExpr(
            "doc_id", "n_bytes", "coalesce(tokens, 0) AS n_tokens"
        )

    def vocabulary(self, texts: DataFrame) -> DataFrame:
        """Return each distinct `pretoken` in `text`, its document frequency (`documents`) and token count (`pieces`)."""
        char_classes = self._classes
        special_tokens = self._specials
        tokenizer = self._tokenizer

        def count_documents(batch: pa.RecordBatch) -> list:
            pretokens, pretoken_ids, _ = _pretoken_frequencies(
                batch["text"], char_classes.value, special_tokens
            )
            return [
                pretokens,
                np.bincount(pretoken_ids.values, minlength=len(pretokens)),
            ]

        def count_pieces(pretokens: pa.Array) -> pa.Array:
            encode = tokenizer.value.encode
            return pa.array(
                [
                    len(encode(text, add_special_tokens=False))
                    for text in pretokens.to_pylist()
                ],
                pa.int64(),
            )

        partial_counts = map_slices(
            texts.select("text"), count_documents, "pretoken string, documents bigint"
        )
        doc_frequencies = partial_counts.groupBy("pretoken").agg(
            F.sum("documents").alias("documents")
        )
        return doc_frequencies.withColumn(
            "pieces", map_column(col("pretoken"), count_pieces, "bigint")
        )

    def _frequencies(self, texts: DataFrame) -> DataFrame:
        char_classes = self._classes
        special_tokens = self._specials

        def count_pretokens(batch: pa.RecordBatch) -> list:
            pretokens, pretoken_ids, counts = _pretoken_frequencies(
                batch["text"], char_classes.value, special_tokens
            )
            return [
                batch["key"].take(pretoken_ids.row_numbers()),
                pretokens.take(pretoken_ids.values),
                counts,
            ]

        return map_slices(
            texts, count_pretokens, "key bigint, pretoken string, frequency bigint"
        )


def _frequency_cutoff(vocabulary: DataFrame, limit: int) -> int:
    """Return the lowest document frequency cutoff that at most `limit` pre-tokens exceed.

    Uses a log-scale histogram with eight bins per power of two, so at most a few hundred rows are collected.
    """
    histogram = vocabulary.groupBy(floor(8 * log2("documents"))).agg(
        F.max("documents"), F.count("*")
    )
    for _, doc_frequency, n_pretokens in sorted(histogram.collect(), reverse=True):
        limit -= n_pretokens
        if limit < 0:
            return doc_frequency
    return 0


def _special_tokens(config: dict) -> list[str]:
    """Return the special token strings, longest first. Raise ValueError for an unsupported tokenizer config."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_literal = not any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        not (is_byte_level and is_literal)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
    ):
        raise ValueError(
            "only byte-level tokenizers that neither normalize nor add or strip spaces are supported"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def _pretoken_frequencies(
    texts: pa.Array, char_classes: np.ndarray, special_tokens: list[str]
) -> tuple[pa.Array, Ragged, np.ndarray]:
    """Return the batch's distinct pre-tokens, the indices of those in each text, and their counts per text."""
    segments = texts
    offsets = np.arange(len(texts) + 1)
    if special_tokens:
        split = re.compile(f"({'|'.join(map(re.escape, special_tokens))})").split
        segment_lists = pa.array(
            [split(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        segments = segment_lists.flatten()
        offsets = segment_lists.offsets.to_numpy()
    starts = pretoken_starts(segments, char_classes)
    is_special = pc.is_in(segments, pa.array(special_tokens, segments.type)).to_numpy(
        zero_copy_only=False
    )
    starts = starts.where((starts.values == 0) | ~np.repeat(is_special, starts.lengths))
    pretokens = split_at(segments, starts)
    return (
        pretokens.dictionary,
        *Ragged(pretokens.indices.to_numpy(), starts.offsets[offsets]).distinct(),
    )
