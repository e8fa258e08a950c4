"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. See the operators in ``claimloom.llm`` for how null or
empty text, null or duplicate IDs and empty tables are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimloom.llm import jobs
from claimloom.llm.decontamination import decontaminate
from claimloom.llm.line_dedup import drop_repeated_lines
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.llm.toxicity import drop_toxic
from claimloom.session import build_session
from claimloom.sources.files import qualify_path, read_text, write_text
from claimloom.sources.scratch import scratch_scope
from claimloom.sources.store import TableStore

# Records the run's corpus directory, followed by one line per completed stage.
PROGRESS_FILE = "progress.txt"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, jobs.fit_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate lines and documents containing only duplicate lines, and update ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, **jobs.SIMHASH_SETTINGS)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return decontaminate(docs, jobs.load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return the segments of the packed training sequences."""
    return jobs.pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output as Parquet for the next.

    Outputs are saved by stage name under ``out_dir``, or in the shared scratch directory by
    default. A stage's intermediate tables are deleted when it ends. With ``resume``, stages
    completed by the last run in ``out_dir`` are skipped; that run must have used the same corpus.
    """
    store = TableStore(spark, out_dir)
    source_path = qualify_path(spark, sf_dir)
    docs = jobs.load_table(spark, sf_dir, "documents")
    progress_path = store.path(PROGRESS_FILE)
    progress_lines = read_text(spark, progress_path).splitlines() if resume else []
    previous_source_path, *completed_stages = progress_lines or [source_path]
    if previous_source_path != source_path:
        raise ValueError(
            f"{out_dir} holds a run on {previous_source_path}, not on {source_path}"
        )
    write_text(spark, progress_path, "\n".join([source_path, *completed_stages]))
    for name, stage in STAGES:
        if name not in completed_stages:
            with scratch_scope(spark):
                store.save(name, stage(spark, docs, sf_dir))
            completed_stages.append(name)
            write_text(
                spark, progress_path, "\n".join([source_path, *completed_stages])
            )
        docs = store.load(name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus into packed training sequences, and print the rows that each stage left."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages already finished"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    run(spark, args.corpus, args.output, args.resume)
    for name, _ in STAGES:
        print(f"{name}: {TableStore(spark, args.output).load(name).count()} rows")


if __name__ == "__main__":
    main()
