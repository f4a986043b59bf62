"""The command line: list the queries, or run one from an input location to an output folder."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.catalog import QUERIES
from ledgerlens.errors import InputError
from ledgerlens.session import build_session
from ledgerlens.sources.tables import write_and_reload

_QUERY_OPTIONS = {
    "pick_on": {
        "choices": ["valid", "test"],
        "help": "risk jobs: the split that decides the winner",
    },
    "leak_free": {
        "action": "store_true",
        "help": "risk jobs: impute from the training years only",
    },
    "threshold": {
        "type": float,
        "help": "risk jobs, score_metric_report: the least probability that predicts 1",
    },
    "deliveries": {
        "help": "score_new_deliveries: the folder of delivered files, if not the source"
    },
    "files_per_batch": {
        "type": int,
        "help": "streams: the most files to take in one micro-batch",
    },
}


def run_query(
    spark: SparkSession, name: str, source: str, output: str, **query_options
) -> DataFrame:
    """Run a query and, unless it is streaming, write its result to the `result` table alongside its other outputs."""
    query = QUERIES[name]
    parameters = inspect.signature(query).parameters
    if unknown_options := query_options.keys() - parameters.keys():
        raise InputError(f"{name} has no setting {', '.join(sorted(unknown_options))}")
    if "output" in parameters:
        query_options["output"] = output
    result_df = query(spark, source, **query_options)
    # Streaming queries maintain their own output table, and copying it on every start would be wasteful.
    return (
        result_df
        if name.startswith("stream_")
        else write_and_reload(result_df, f"{output}/result")
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each query does")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from `list`"
    )
    run_parser.add_argument(
        "source", help="the folder that holds the input tables, or a single table"
    )
    run_parser.add_argument("output", help="the folder to write to")
    run_parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    for name, option_spec in _QUERY_OPTIONS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **option_spec
        )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    query_options = {
        name: value for name, value in vars(args).items() if name in _QUERY_OPTIONS
    }
    try:
        run_query(
            build_session(args.cores),
            args.query,
            args.source,
            args.output,
            **query_options,
        ).show()
    except InputError as error:
        parser.exit(1, f"ledgerlens: {error}\n")
