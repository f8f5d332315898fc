"""Run one corpus query from the command line: `python -m remitflow.llm NAME --data DATA`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from remitflow.llm import queries
from remitflow.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query, and write its result as Parquet or show its first rows."""
    parser = argparse.ArgumentParser(
        prog="remitflow.llm", description="Preparing a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables, in Parquet"
            )
            subparser.add_argument("--output", help="new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result_df = args.query(spark or build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
