"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from claimloom.llm.embedding_dedup import bits_needed, dedup_embeddings
from claimloom.llm.sql import EMBEDDING_COMPONENTS
from tests.compare import assert_tables_equal, run_sql

SCHEMA = "vec_id long, embedding array<double>, label string, node string"


def test_chains_and_dense_clusters_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    cluster = rng.normal(size=16) + rng.normal(0, 0.12, (400, 16))
    chain = np.cumsum(rng.normal(0, 0.1, (100, 16)), axis=0) + rng.normal(size=16)
    vectors = np.vstack(
        [cluster, chain, np.tile(cluster[0], (200, 1)), rng.normal(size=(300, 16))]
    )
    table = pa.table(
        {
            "vec_id": rng.permutation(len(vectors)),
            "embedding": list(vectors.astype(np.float32)),
            "label": (rng.random(len(vectors)) < 0.2).astype(np.int32),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(tmp_path, EMBEDDING_COMPONENTS)
    assert len(set(expected["n_links"].to_pylist())) > 50
    df = spark.createDataFrame(table)
    assert_tables_equal(
        dedup_embeddings(df, within="label", miss_rate=1e-9, block_rows=40), expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + n, vector, "a", "") for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], None, ""),
        (2, [1.0, 0.0], None, ""),
        (3, [1.0, 0.0], "b", ""),
    ]
    rows += [
        (4, [1.0, 0.0, 0.0], "a", ""),
        (5, [-1.0, 0.0], "a", ""),
        (None, None, None, None),
    ]
    rows += [
        (6, [1.0, 0.0], "a", ""),
        (6, [1.0, -0.0], "a", ""),
        (None, [1e300, 1e298], "a", ""),
    ]
    rows += [(7, [1e-300, 0.0], "a", "")]
    actual = dedup_embeddings(
        spark.createDataFrame(rows, SCHEMA), within="label"
    ).collect()
    expected = [(row[0], 0, row[0], True) for row in rows[:-4]]
    expected += [
        (6, 3, 6, True),
        (6, 3, 6, True),
        (None, 3, 6, False),
        (7, 3, 6, False),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_signature_length_grows_with_row_count():
    assert [bits_needed(count, 0.98, 1e-5) for count in (0, 10**6, 10**10)] == [
        20,
        20,
        34,
    ]


def test_low_threshold_finds_all_similar_pairs(spark):
    vectors = np.random.default_rng(1).normal(size=(120, 6))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(120), "embedding": list(vectors)})
    )
    actual = dedup_embeddings(df, threshold=0.7).orderBy("vec_id").collect()
    assert [row.n_links for row in actual] == (
        (unit_vectors @ unit_vectors.T >= 0.7).sum(axis=1) - 1
    ).tolist()


def test_handles_empty_input(spark):
    assert dedup_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
