"""Integration tests for the jobs and the pipeline on the sample corpus."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from claimloom.llm import jobs, sql
from claimloom.llm.__main__ import main
from claimloom.llm.token_store import TokenStore
from claimloom.sources.scratch import materialize
from tests.compare import assert_tables_equal, rows, run_sql
from tests.llm.corpora import documents, make_edge_case_rows, token_ids
from tests.llm.test_simhash import cluster_fingerprints, plain_fingerprint
from tests.llm.test_substring_dedup import brute_force_dedup


def read_column_mapping(data_dir: str, table: str, key: str, value: str) -> dict:
    return dict(rows(pq.read_table(f"{data_dir}/{table}.parquet"), key, value))


def find_contaminated_ids(data_dir: str, texts: dict[int, str]) -> set[int]:
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(item)
        for item in read_column_mapping(
            data_dir, "benchmark", "item_id", "text"
        ).values()
    ]
    normalized = {doc_id: normalize(text) for doc_id, text in texts.items()}
    return {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in items)
    }


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_mapping(sample_dir, "documents", "doc_id", "text")


def test_url_verdicts(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    assert {verdict for (verdict,) in rows(verdicts_df, "verdict")} == {
        "allow",
        "block",
    }
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", expr("if(rule is null, null, verdict)")
    ).drop("score")
    assert_tables_equal(rule_verdicts_df, run_sql(sample_dir, sql.URL_RULE_MATCHES))


def test_license_labels(spark, sample_dir):
    actual = jobs.license_labels(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, sql.LICENSE_FAMILY_PLACES)
    assert_tables_equal(actual.select(expected.column_names), expected)
    assert {("", "cc-by-nc", 1), ("", "", 0)} < set(
        rows(actual, "base_labels", "labels", "score")
    )


def test_embedding_components(spark, sample_dir):
    expected = run_sql(sample_dir, sql.EMBEDDING_COMPONENTS)
    assert_tables_equal(jobs.embedding_components(spark, sample_dir), expected)


def test_stored_token_ids(spark, sample_dir, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        ids = np.array([*token_ids("byte_bpe_50k.json", text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(jobs.stored_token_ids(spark, sample_dir)) == expected


def test_cli_writes_result_and_token_store(spark, sample_dir, texts, tmp_path):
    main(["stored_token_ids", sample_dir, str(tmp_path)])
    assert pq.read_table(tmp_path / "stored_token_ids").num_rows == len(texts)
    ids = TokenStore.open(str(tmp_path / "tokens")).get(max(texts))
    assert ids.tolist() == [*token_ids("byte_bpe_50k.json", texts[max(texts)]), 2]


def test_repeated_substrings(spark, sample_dir, texts):
    expected = []
    for doc_id, spans, deduped_bytes in brute_force_dedup(list(texts.items()), 200):
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(deduped_bytes).hexdigest()
        expected.append(
            (doc_id, size, size - len(deduped_bytes), spans.count("{"), digest)
        )
    assert rows(jobs.repeated_substrings(spark, sample_dir)) == expected


def test_simhash_components(spark, sample_dir, texts):
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts.items()}
    clusters = cluster_fingerprints(set(fingerprints.values()), 4)
    first_doc_ids = {}
    expected = [
        (i, f"{fp % 2**64:016x}", first_doc_ids.setdefault(clusters[fp], i))
        for i, fp in fingerprints.items()
    ]
    assert rows(jobs.simhash_components(spark, sample_dir)) == expected


def test_benchmark_contamination(spark, sample_dir, texts):
    actual = rows(
        jobs.benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
    )
    flagged = {doc_id for doc_id, flag in actual if flag}
    exact_matches = find_contaminated_ids(sample_dir, texts)
    assert len(actual) == len(texts)
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) <= 1.2 * len(exact_matches)
    )


def test_toxicity_on_held_out_labels(spark, large_sample_dir):
    labels = read_column_mapping(large_sample_dir, "labels", "doc_id", "toxic")
    scored = jobs.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    y_pred, y_true = np.array(pairs).T
    assert (y_pred == y_true).mean() > 0.95 > 1 - y_true.mean()
    assert y_true[y_pred == 1].mean() > 0.9


def test_each_pipeline_stage_takes_effect(spark, sample_dir, texts):
    docs = jobs.load_table(spark, sample_dir, "documents")
    snapshots = [texts]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, sample_dir), name)
        snapshots.append(dict(rows(docs, "doc_id", "text")))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        assert snapshots[-1].keys() <= snapshots[-2].keys() and len(
            snapshots[-1]
        ) > 0.8 * len(snapshots[-2])
    _, non_toxic, line_deduped, doc_deduped, decontaminated = snapshots
    lines = [
        line.strip() for text in line_deduped.values() for line in text.split("\n")
    ]
    clusters = cluster_fingerprints(
        {plain_fingerprint(text) for text in line_deduped.values()}, 4
    )
    assert len(non_toxic) < len(texts) and len(lines) == len(set(lines))
    assert len(doc_deduped) == len(set(clusters.values()))
    assert find_contaminated_ids(sample_dir, doc_deduped) and not find_contaminated_ids(
        sample_dir, decontaminated
    )

    token_counts_df = (
        corpus_pipeline.run(spark, sample_dir).groupBy("doc_id").sum("length")
    )
    expected = {
        key: len(token_ids("word_bpe_49k.json", text)) + 1
        for key, text in decontaminated.items()
    }
    assert dict(rows(token_counts_df)) == expected


@pytest.mark.parametrize("given", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir, given):
    docs = documents(spark, given)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir), name)
    assert docs.isEmpty() == (not given)
