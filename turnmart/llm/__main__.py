"""Apply one operator to the corpus in a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from turnmart.llm import queries
from turnmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.abusive_clauses,
        queries.language_model_scores,
        queries.near_duplicates,
        queries.benchmark_leaks,
        queries.license_mentions,
        queries.document_trees,
        queries.packed_sequences,
        queries.document_shards,
        queries.chat_samples,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="turnmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    if JOBS[args.job] is queries.document_shards:
        queries.document_shards(build_session(), args.data, args.output)
    else:
        JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
