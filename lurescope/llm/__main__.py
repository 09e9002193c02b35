"""CLI entry point: `python -m lurescope.llm <query> --data-dir <tables> --output <folder>`."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lurescope.cluster import build_session
from lurescope.errors import JobError
from lurescope.llm import queries
from lurescope.sources import store

QUERIES = (
    queries.warc_round_trip,
    queries.url_verdicts,
    queries.text_languages,
    queries.simhash_near_copies,
    queries.embedding_near_copies,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.pii_surrogates,
    queries.bpe_round_trip,
    queries.token_file_round_trip,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and publish its result. Return exit code 1 on a `JobError`."""
    parser = argparse.ArgumentParser(
        prog="lurescope.llm", description="Corpus preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        name = query.__name__.replace("_", "-")
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="where the rows are published"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        store.publish(args.query(spark, args.data_dir), args.output).show()
    except JobError as error:
        print(f"lurescope.llm: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
