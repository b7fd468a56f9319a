"""Tests for hash aggregates exchanged between blocks and buckets, against a plain Python reference."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from eventweir.llm.ragged import from_lists
from eventweir.llm.tallies import HashAggregation, map_with_hash_aggregates
from tests.support import collect_rows


@pytest.mark.parametrize("n_hashes", [0, 10**7], ids=["few blocks", "many blocks"])
def test_each_occurrence_of_matching_hash_receives_its_aggregates(spark, n_hashes):
    def extract_entries(batch):
        hashes = from_lists(batch["hashes"])
        key = np.repeat(batch["key"].to_numpy(), hashes.lengths)
        return {
            "hash": hashes.values,
            "first": key,
            "last_even": pa.array(key, mask=key % 2 == 1),
        }

    def build_output_columns(batch, positions, aggregates):
        return [
            batch["key"].take(from_lists(batch["hashes"]).rows_at(positions)),
            *aggregates.columns,
        ]

    rng, keys_by_hash = Random(1), defaultdict(list)
    rows = [
        (2**62 + n, [7, *(rng.randint(-90, 90) * 3**35 for _ in range(n % 9))])
        for n in range(60)
    ]
    rows += [(-1, []), (-2, [7, 7])]
    for key, hashes in rows:
        for hash_value in hashes:
            keys_by_hash[hash_value].append(key)
    expected = [
        (key, hash_value, len(keys), min(keys), max(even_keys))
        for hash_value, keys in keys_by_hash.items()
        if (even_keys := [key for key in keys if key % 2 == 0 and key > min(keys)])
        for key in keys
    ]
    df = spark.createDataFrame(rows, "key bigint, hashes array<bigint>")
    aggregation = HashAggregation(
        extract_entries, {"last_even": "max"}, pc.field("first") < pc.field("last_even")
    )
    schema = "key bigint, hash bigint, holders bigint, first bigint, last_even bigint"
    assert sorted(
        collect_rows(
            map_with_hash_aggregates(
                df, n_hashes, aggregation, build_output_columns, schema
            )
        )
    ) == sorted(expected)
    assert (
        collect_rows(
            map_with_hash_aggregates(
                df.where("key = -1"),
                n_hashes,
                aggregation,
                build_output_columns,
                schema,
            )
        )
        == []
    )
