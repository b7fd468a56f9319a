"""Byte-level BPE encoding and decoding, with long texts distributed across tasks.

Long texts are split into overlapping chunks that are pre-tokenized independently. A chunk may start in the
middle of a pre-token, but it agrees with the previous chunk from their first shared boundary onward. Chunks
are aligned at that boundary before encoding, so the token ids match those from encoding the text in one pass.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    unhex,
)

from eventweir.llm.batches import map_column, map_slices, whole_text
from eventweir.llm.pretokens import (
    CONTEXT_CHARS,
    character_classes,
    split_at,
    pretoken_starts,
)
from eventweir.llm.ragged import Ragged, from_lists, raw_bytes, to_binary
from eventweir.operators.joins import skew_join


class BytePairCodec:
    """BPE encoder and decoder using the merge ranks in a `.tiktoken` file. Special tokens are not supported."""

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        ranks = _read_ranks(ranks_path)
        vocab = dict(zip(ranks.values(), ranks))
        broadcast = spark.sparkContext.broadcast
        self._classes = broadcast(character_classes())
        # The pattern matches the entire input as one pre-token, so tiktoken only applies the merges.
        self._merger = broadcast(
            tiktoken.Encoding(
                "merges", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
        )
        self._token_bytes = broadcast(
            pa.array([vocab.get(rank, b"") for rank in range(max(vocab) + 1)])
        )

    def encode(
        self,
        docs: DataFrame,
        chunk_chars: int = 32_768,
        overlap_chars: int = 256,
        round_trip: bool = False,
    ) -> DataFrame:
        """Return `doc_id` and token `ids` for every row. Empty or null text produces no ids.

        Texts that fit in one chunk are encoded without a shuffle. Duplicate long texts are encoded once.
        Chunk sizes never affect the ids. `round_trip` appends a `decoded` column, equivalent to calling
        `decode` on the ids but without needing a second Python worker in every task.
        """
        if not 2 * CONTEXT_CHARS <= overlap_chars <= chunk_chars:
            raise ValueError(
                f"overlap_chars must be from {2 * CONTEXT_CHARS} to chunk_chars"
            )
        texts = docs.select("doc_id", whole_text())
        is_long = length("text") > chunk_chars + overlap_chars
        long_texts = texts.where(is_long).withColumn("digest", unhex(sha2("text", 256)))

        chunks = self._pretokenize(
            _split_into_chunks(long_texts, chunk_chars, overlap_chars)
        )
        spans = _align_chunks(chunks, chunk_chars, overlap_chars).repartition(
            "digest", "origin"
        )
        ordered_ids_sql = "flatten(array_sort(collect_list(struct(origin, ids)), (a, b) -> a.origin - b.origin).ids)"
        encoded = (
            self._encode_spans(spans)
            .groupBy("digest")
            .agg(expr(f"{ordered_ids_sql} AS ids"))
        )
        encoded = skew_join(
            long_texts.select("doc_id", "digest"), encoded, ["digest"]
        ).drop("digest")
        if round_trip:
            encoded = encoded.withColumn("decoded", self.decode("ids"))
        return self._encode_whole(texts.where(~is_long), round_trip).unionByName(
            encoded
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. The result is binary because a truncated sequence may end mid-character.

        Null is treated as an empty sequence. An out-of-vocabulary id raises an error.
        """
        token_bytes = self._token_bytes
        return map_column(
            ids,
            lambda id_lists: _concat_token_bytes(id_lists, token_bytes.value),
            "binary",
        )

    def _encode_whole(self, texts: DataFrame, round_trip: bool) -> DataFrame:
        char_classes = self._classes
        encoder = self._merger
        token_bytes = self._token_bytes

        def encode_batch(batch: pa.RecordBatch) -> list:
            ids = _encode_pieces(
                batch["text"],
                pretoken_starts(batch["text"], char_classes.value),
                encoder.value,
            )
            return [
                batch["doc_id"],
                ids,
                *([_concat_token_bytes(ids, token_bytes.value)] if round_trip else []),
            ]

        return map_slices(
            texts,
            encode_batch,
            "doc_id bigint, ids array<int>"
            + (", decoded binary" if round_trip else ""),
        )

    def _pretokenize(self, chunks: DataFrame) -> DataFrame:
        """Add a `starts` column with each chunk's pre-token offsets, relative to the full text."""
        char_classes = self._classes

        def pretokenize_batch(batch: pa.RecordBatch) -> list:
            starts = pretoken_starts(batch["text"], char_classes.value)
            return [
                *batch.columns,
                _shift_starts(starts, batch["origin"].to_numpy()).to_arrow(),
            ]

        return map_slices(
            chunks,
            pretokenize_batch,
            "digest binary, origin int, text string, starts array<int>",
        )

    def _encode_spans(self, spans: DataFrame) -> DataFrame:
        encoder = self._merger

        def encode_batch(batch: pa.RecordBatch) -> list:
            starts = _shift_starts(
                from_lists(batch["starts"]), -batch["origin"].to_numpy()
            )
            return [
                batch["digest"],
                batch["origin"],
                _encode_pieces(batch["text"], starts, encoder.value),
            ]

        return map_slices(
            spans, encode_batch, "digest binary, origin int, ids array<int>"
        )


@lru_cache(maxsize=4)
def _read_ranks(path: str) -> dict[bytes, int]:
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into deduplicated chunks that start every `size` characters and overlap by `overlap`."""
    pattern = f"(?s)(?=(.{{1,{size + overlap}}}+)).{{1,{size}}}+"
    chunks = texts.select(
        "digest", posexplode(regexp_extract_all("text", lit(pattern), 1))
    )
    return chunks.selectExpr(
        "digest", f"pos * {size} AS origin", "col AS text"
    ).dropDuplicates(["digest", "origin"])


def _align_chunks(chunks: DataFrame, size: int, overlap: int) -> DataFrame:
    """Trim chunks to contiguous, non-overlapping spans of complete pre-tokens.

    Each chunk is trimmed to start at the first boundary it shares with the previous chunk. If one pre-token
    covers the entire overlap, there is no shared boundary, so they are cut at its midpoint and merged into one span.
    """
    window_sql = "OVER (PARTITION BY digest ORDER BY origin)"
    # Boundaries near the end of a chunk are unreliable because they lack lookahead context.
    tail_sql = f"filter(starts, s -> s BETWEEN origin + {size} AND origin + {size + overlap - CONTEXT_CHARS})"
    boundary_sql = f"if(origin = 0, 0, array_min(array_intersect(starts, lag({tail_sql}) {window_sql})))"
    boundaries = chunks.selectExpr("*", f"{boundary_sql} AS seam")
    splits = boundaries.selectExpr(
        "*",
        f"coalesce(seam, origin + {overlap // 2}) AS cut",
        f"max(seam) {window_sql} AS span",
    )
    trimmed = splits.selectExpr(
        "*", f"coalesce(lead(cut) {window_sql}, origin + length(text)) AS stop"
    ).selectExpr(
        "digest",
        "span AS origin",
        "cut",
        "substring(text, cut - origin + 1, stop - cut) AS text",
        "filter(starts, s -> s >= cut AND s < stop) AS starts",
    )
    spans = trimmed.groupBy("digest", "origin").agg(
        expr("sort_array(collect_list(struct(cut, text, starts))) AS p")
    )
    return spans.selectExpr(
        "digest",
        "origin",
        "array_join(p.text, '') AS text",
        "flatten(p.starts) AS starts",
    )


def _shift_starts(starts: Ragged, shifts: np.ndarray) -> Ragged:
    return Ragged(starts.values + np.repeat(shifts, starts.lengths), starts.offsets)


def _encode_pieces(
    texts: pa.Array, starts: Ragged, encoder: tiktoken.Encoding
) -> pa.ListArray:
    """Return each text's token ids, given its pre-token offsets. Each distinct pre-token is encoded once."""
    pretokens = split_at(texts, starts)
    encoded = map(
        encoder.encode_ordinary, pretokens.dictionary.to_numpy(zero_copy_only=False)
    )
    ids = from_lists(pa.array(encoded, pa.list_(pa.int32())).take(pretokens.indices))
    return Ragged(ids.values, ids.offsets[starts.offsets]).to_arrow()


def _concat_token_bytes(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = from_lists(id_lists)
    tokens = raw_bytes(token_bytes.take(ids.values))
    return to_binary(Ragged(tokens.values, tokens.offsets[ids.offsets]))
