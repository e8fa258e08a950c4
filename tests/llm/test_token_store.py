"""Test token store round trips and the store's minimal perfect hash."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from claimloom.llm.token_store import TokenStore, document_keys, write_token_store
from tests.llm.corpora import documents, make_edge_case_rows, prose, token_ids

TOKENIZER = "byte_bpe_50k.json"
ROWS = [
    *make_edge_case_rows(),
    *[
        (doc_id, prose(random.Random(doc_id), doc_id % 50))
        for doc_id in range(0, 900, 3)
    ],
    *[(500, "one row many times")] * 150,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    session = spark.newSession()
    path = tmp_path_factory.mktemp("token store")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        documents(session, ROWS), str(path), TOKENIZER, end_id=2, keys_per_part=20
    )
    return path


def slots(keys: np.ndarray) -> list[int]:
    pilots = find_pilots(keys)
    return sorted(
        compute_slots(
            keys, pilots[compute_buckets(keys, len(keys))], len(keys)
        ).tolist()
    )


@given(st.sets(st.integers(0, 2**64 - 1), min_size=1))
def test_hash_is_minimal_and_perfect(keys):
    assert slots(np.array(list(keys), np.uint64)) == list(range(len(keys)))


def test_hash_handles_large_key_sets_and_rejects_duplicates():
    assert slots(np.arange(200_000, dtype=np.uint64)) == list(range(200_000))
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([1, 1], np.uint64))


def test_round_trip_preserves_rows_and_token_order_across_shards(spark, folder):
    fetched_df = TokenStore.open(str(folder)).fetch(
        document_keys(documents(spark, ROWS))
    )
    rows = fetched_df.orderBy("start").collect()
    stored_docs = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows
    ]
    assert Counter(stored_docs) == Counter(
        (key, (*token_ids(TOKENIZER, text), 2)) for key, text in ROWS
    )
    non_null_ids = sorted(key for key, _ in ROWS if key is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]

    shards = sorted(folder.glob("shard-*"))
    raw_tokens = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 3 and raw_tokens.tolist() == [
        token for _, ids in stored_docs for token in ids
    ]


def test_lookup_returns_known_keys_and_rejects_unknown_keys(spark, folder):
    store = TokenStore.open(folder.as_uri().replace("%20", " "))
    for doc_id, text in ROWS[len(make_edge_case_rows()) :]:
        assert store.get(doc_id).tolist() == [*token_ids(TOKENIZER, text), 2]
    assert store.get(500, copy=149).tolist() == store.get(500).tolist()
    unknown_keys = [
        (500, 150),
        (None, 2),
        *[(doc_id, 0) for doc_id in range(1, 300, 3)],
    ]
    for key in unknown_keys:
        with pytest.raises(KeyError):
            store.get(*key)
    keys_df = spark.createDataFrame(
        [*unknown_keys, (3, None), (3, 0), (3, 0)], "doc_id long, copy long"
    )
    assert [row.doc_id for row in store.fetch(keys_df).collect()] == [3, 3]


def test_write_handles_32_bit_ids_and_empty_input_and_rejects_overwrite(
    spark, tmp_path, folder
):
    uint32_store = write_token_store(
        documents(spark, [(1, "")]), f"{tmp_path}/wide", TOKENIZER, 70_000
    )
    assert (uint32_store.id_bytes, uint32_store.get(1).tolist()) == (4, [70_000])
    empty_df = documents(spark, [])
    empty_store = write_token_store(empty_df, f"{tmp_path}/empty", TOKENIZER, 2)
    assert empty_store.fetch(document_keys(documents(spark, [(0, "")]))).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(empty_df, str(folder), TOKENIZER, 2)
