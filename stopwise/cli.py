"""Command-line interface for running jobs and for refreshing and querying a warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from stopwise import defaults
from stopwise.jobs import all_jobs
from stopwise.plans.boards.candidates import UnknownStation
from stopwise.plans.warehouse.refresh import Warehouse, refresh
from stopwise.plans.warehouse.serving import (
    query_board,
    query_lines,
    query_stations,
    open_serving_layer,
)
from stopwise.schema import BATCH_KEY
from stopwise.session import build_session
from stopwise.sources import files
from stopwise.streaming.ingest import start_ingest_stream

# argparse options for each parameter annotation. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    tuple[date, date]: {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
    },
    Sequence[str] | None: {"nargs": "+"},
}


def _refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    feeds: Sequence[str] | None = None,
    unpacked: bool = False,
    allow_missing: bool = False,
) -> DataFrame:
    """Refresh a warehouse from a landing directory and show its summary."""
    warehouse = refresh(
        spark, landing_dir, warehouse_dir, feeds, unpacked, allow_missing
    )
    return warehouse.summary().orderBy("subject", "item")


def _watch(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, every: str = "1 minute"
) -> None:
    """Ingest new archives into a warehouse as they arrive, until stopped."""
    start_ingest_stream(
        Warehouse(spark, warehouse_dir), landing_dir, f"{warehouse_dir}/stream", every
    ).awaitTermination()


def _problems(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List a warehouse's rejected archives and feeds, with the rejection reason."""
    if not files.exists(f"{warehouse_dir}/bronze"):
        raise FileNotFoundError(
            f"Nothing has been loaded into {warehouse_dir}; run refresh first."
        )
    return Warehouse(spark, warehouse_dir).problems().orderBy(*BATCH_KEY)


def _lines(
    spark: SparkSession, warehouse_dir: str, feed: str | None = None
) -> DataFrame:
    """List the lines in a warehouse's serving layer."""
    return query_lines(open_serving_layer(spark, warehouse_dir), feed)


def _stations(
    spark: SparkSession, warehouse_dir: str, feed: str | None = None, route_id: str = ""
) -> DataFrame:
    """List the stations in a warehouse's serving layer, optionally filtered to one line."""
    return query_stations(open_serving_layer(spark, warehouse_dir), feed, route_id)


def _departures(
    spark: SparkSession,
    warehouse_dir: str,
    stop_id: str,
    feed: str | None = None,
    moment: datetime | None = None,
    limit: int = defaults.DEFAULT_BOARD_LIMIT,
) -> DataFrame:
    """Show a station's next departures as of now or a given time (local unless it includes a time zone)."""
    return query_board(
        open_serving_layer(spark, warehouse_dir),
        stop_id,
        moment or datetime.now(UTC),
        feed,
        limit,
    )


def _add_arguments(subparser: argparse.ArgumentParser, func: Callable) -> None:
    """Add a function's parameters after `spark` as CLI arguments: positional if required, otherwise options."""
    for parameter in list(inspect.signature(func).parameters.values())[1:]:
        argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **argparse_kwargs)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **argparse_kwargs,
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet to a folder that is new",
    )
    subparser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=40,
        help="rows to print if it is not saved",
    )
    subparser.set_defaults(function=func)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stopwise", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    jobs = [job for _, job in sorted(all_jobs().items())]
    for func in [_refresh, _watch, _problems, _lines, _stations, _departures, *jobs]:
        name = func.__name__.lstrip("_")
        docstring = inspect.getdoc(func)
        _add_arguments(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            func,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    func, master, output_dir, num_rows = (
        args.pop(name) for name in ("function", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stopwise").setLevel(logging.INFO)
    try:
        result = func(SparkSession.getActiveSession() or build_session(master), **args)
    except (FileNotFoundError, UnknownStation, ValueError) as error:
        parser.exit(1, f"stopwise: {error}\n")
    if result is None:
        return
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(num_rows, truncate=False)
