"""Command-line interface for the corpus jobs: ``python -m limnostar.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from limnostar.llm import queries
from limnostar.session import create_session

JOBS = (
    queries.main_texts,
    queries.quality_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.contaminated_documents,
    queries.pseudonymous_documents,
    queries.source_mix,
    queries.balanced_shards,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a data directory and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser(prog="limnostar.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
    args = parser.parse_args(argv)
    args.job(create_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
