"""Tests for interrupting and resuming the pipeline. Each stub stage drops the smallest doc_id."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimloom.sources.scratch import materialize
from tests.compare import rows

STAGE_NAMES = ["first", "second", "third"]


class StageRecorder:
    """Record executed stages and their scratch files, and raise at the ``stop_at`` stage."""

    def __init__(self):
        self.ran = []
        self.scratch = []
        self.stop_at = None

    def apply(self, name, spark, docs, sf_dir):
        if name == self.stop_at:
            raise InterruptedError(name)
        self.ran.append(name)
        output_df = materialize(docs.orderBy("doc_id").offset(1), name)
        self.scratch += [Path(urlparse(file).path) for file in output_df.inputFiles()]
        return output_df


@pytest.fixture
def stages(monkeypatch):
    recorder = StageRecorder()
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(n, partial(recorder.apply, n)) for n in STAGE_NAMES],
    )
    return recorder


def write_corpus(data_dir: Path, ids: range) -> str:
    data_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": pa.array(ids, pa.int64())}), data_dir / "documents.parquet"
    )
    return str(data_dir)


def test_resume_skips_completed_stages_and_ignores_stale_output(
    spark, tmp_path, stages
):
    output_dir = f"{tmp_path}/out"
    corpus_pipeline.run(spark, write_corpus(tmp_path, range(5)), output_dir)
    corpus_dir, stages.ran, stages.stop_at = (
        write_corpus(tmp_path, range(10, 15)),
        [],
        "second",
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    stages.stop_at = None
    assert rows(corpus_pipeline.run(spark, corpus_dir, output_dir, resume=True)) == [
        (13,),
        (14,),
    ]
    assert stages.ran == STAGE_NAMES
    assert stages.scratch and not any(file.exists() for file in stages.scratch)


def test_resume_rejects_different_corpus(spark, tmp_path, stages):
    output_dir = f"{tmp_path}/out"
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path / "a", range(0)), output_dir
    ).isEmpty()
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run(
            spark, write_corpus(tmp_path / "b", range(5)), output_dir, resume=True
        )


def test_cli_reports_row_count_per_stage(spark, tmp_path, stages, capsys):
    corpus_pipeline.main(
        [write_corpus(tmp_path, range(5)), f"{tmp_path}/out", "--resume"]
    )
    assert capsys.readouterr().out == "first: 4 rows\nsecond: 3 rows\nthird: 2 rows\n"
