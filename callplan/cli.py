"""Run the library's jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callplan.operators.slots import DEFAULT_SLOT_GRID
from callplan.plans.intake import ingest_workbooks
from callplan.plans.modelling import predict_bookings
from callplan.plans.scheduling import plan_from_workbook_folder
from callplan.queries.catalog import get_all_queries
from callplan.session import build_session
from callplan.sources.scratch import scratch_scope
from callplan.sources.store import Store
from callplan.sources.tables import read_table
from callplan.sources.workbooks import read_workbook_folder

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callplan").setLevel(logging.INFO)
    with scratch_scope():
        arguments.job(spark or build_session(), arguments).show(PREVIEW_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "callplan", description="Turn a log of sales calls into a weekly call plan."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries that 'run' accepts")

    plan = subparsers.add_parser(
        "plan", help="go from a folder of workbooks to a published plan and call sheets"
    )
    ingest = subparsers.add_parser(
        "ingest", help="publish the calls in a folder of workbooks as one table"
    )
    for subparser in (plan, ingest):
        subparser.add_argument(
            "--workbooks", required=True, help="folder of .xlsx files"
        )
    plan.add_argument(
        "--observed-day",
        action="store_true",
        help="plan within the hours seen in the workbooks",
    )

    run = subparsers.add_parser("run", help="run one query over the input tables")
    run.add_argument("query", choices=get_all_queries(), metavar="QUERY")
    predict = subparsers.add_parser(
        "predict", help="score the bookings with a saved model"
    )
    predict.add_argument(
        "--model", required=True, help="output folder of balanced_logistic_fit"
    )
    for subparser in (run, predict):
        subparser.add_argument("--data", required=True, help="folder of input tables")

    for subparser, job in {
        plan: _plan,
        ingest: _ingest,
        run: _run_query,
        predict: _predict,
    }.items():
        subparser.add_argument(
            "--output", required=True, help="folder to publish the results in"
        )
        subparser.set_defaults(job=job)
    return parser


def _plan(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    grid = None if arguments.observed_day else DEFAULT_SLOT_GRID
    return plan_from_workbook_folder(
        spark, arguments.workbooks, arguments.output, grid=grid, with_call_sheets=True
    )


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return ingest_workbooks(
        read_workbook_folder(spark, arguments.workbooks), arguments.output
    )


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return predict_bookings(
        read_table(spark, arguments.data, "bookings"), arguments.model, arguments.output
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a query. If it does not publish its own output, publish the result under the query's name."""
    query = get_all_queries()[arguments.query]
    if "output" in inspect.signature(query).parameters:
        return query(spark, arguments.data, arguments.output)
    with Store(spark, arguments.output).publish() as version:
        return version.write(arguments.query, query(spark, arguments.data))
