"""Run one corpus job from the command line, with ``python -m claimloom.llm`` or spark-submit."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from claimloom.llm import jobs
from claimloom.session import build_session
from claimloom.sources.store import TableStore

JOBS = (
    jobs.url_verdicts,
    jobs.deduplicated_lines,
    jobs.benchmark_contamination,
    jobs.stored_token_ids,
    jobs.repeated_substrings,
    jobs.toxicity_scores,
    jobs.license_labels,
    jobs.embedding_components,
    jobs.packed_pieces,
    jobs.simhash_components,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job on a corpus folder, and store its result as Parquet under the job's name."""
    args = _build_parser().parse_args(arguments)
    spark = build_session()
    job = args.job
    store = TableStore(spark, args.output)
    extra_paths = [store.path("tokens")] if job is jobs.stored_token_ids else []
    result_df = store.save(job.__name__, job(spark, args.corpus, *extra_paths))
    print(f"{store.path(job.__name__)}: {result_df.count()} rows")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="claimloom.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description, description=description
        )
        subparser.add_argument("corpus", help="folder with the corpus tables")
        subparser.add_argument("output", help="folder for the result")
        subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
