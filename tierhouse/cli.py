"""Run jobs and queries, and inspect tables, from the command line."""

import argparse
import inspect
import logging
import timeit
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date
from functools import partial
from statistics import mean

from pyspark.sql import DataFrame, SparkSession

from tierhouse import catalog
from tierhouse.operators.profiling import (
    profile_columns,
    profile_key_skew,
    summarize_partitions,
)
from tierhouse.operators.reconcile import compare_tables
from tierhouse.plans.maintenance.compaction import compact
from tierhouse.plans.synthetic import payments
from tierhouse.session import build_session, temporary_scratch
from tierhouse.sources.files import write_files
from tierhouse.sources.tables import resolve_table
from tierhouse.storage.lake import Lake
from tierhouse.storage.layout import get_query_plan
from tierhouse.streaming.runner import DEFAULT_TRIGGER_INTERVAL

Arguments = argparse.Namespace


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lake(args: Arguments) -> Lake:
    return Lake(_get_session(), args.lake)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.out:
        write_files(df, args.out, args.format)
    else:
        df.show()


def _list(_: Arguments) -> None:
    """List the available jobs, streams and queries."""
    print("jobs:", ", ".join(catalog.JOBS))
    print("streams:", ", ".join(catalog.STREAMS), end="\nqueries:\n")
    for name, query in catalog.queries().items():
        print(f"  {name:32}{inspect.getdoc(query)}")


def _run(args: Arguments) -> None:
    """Run all stages of a job. Rerun it on the same lake to ingest new data."""
    catalog.JOBS[args.job](
        catalog.Run(_open_lake(args), args.data, args.as_of, args.line_breaks)
    ).show()


def _stream(args: Arguments) -> None:
    """Stream new files into a table at each trigger interval until interrupted. Restarts resume from the checkpoint."""
    lake = Lake(_get_session(), args.lake, args.every)
    # Await the streams in a worker thread so the main thread can handle an interrupt and stop them all.
    with ThreadPoolExecutor(1) as pool, suppress(KeyboardInterrupt):
        try:
            pool.submit(
                catalog.STREAMS[args.name], catalog.Run(lake, args.data, args.as_of)
            ).result()
        finally:
            for query in lake.spark.streams.active:
                query.stop()


def _query(args: Arguments) -> None:
    """Run a query directly against the source tables."""
    _write_or_show(catalog.queries()[args.name](_get_session(), args.data), args)


def _time(args: Arguments) -> None:
    """Benchmark a query over several runs, discarding its output."""
    query = partial(catalog.queries()[args.name], _get_session(), args.data)
    seconds = timeit.repeat(
        lambda: query().write.format("noop").mode("overwrite").save(),
        number=1,
        repeat=args.runs,
    )
    print(
        f"{args.name}: min {min(seconds):.2f} s, mean {mean(seconds):.2f} s, max {max(seconds):.2f} s"
    )


def _sql(args: Arguments) -> None:
    """Run Spark SQL on the tables of a lake."""
    lake = _open_lake(args)
    lake.register_views()
    _write_or_show(lake.spark.sql(args.statement), args)


def _profile(args: Arguments) -> None:
    """Profile a table's columns and partition sizes, and optionally show its key skew and query plan."""
    df = resolve_table(_get_session(), args.table)
    profile_columns(df).show(len(df.columns), truncate=False)
    summarize_partitions(df).show()
    if args.keys:
        skew_df = profile_key_skew(df, args.keys, args.top).orderBy(
            "key_column", "key_rank"
        )
        skew_df.show(len(args.keys) * args.top, truncate=False)
    if args.plan:
        print(get_query_plan(df))


def _compare(args: Arguments) -> None:
    """Compare two tables by row count, columns, duplicate keys and unmatched rows."""
    spark = _get_session()
    compare_tables(
        resolve_table(spark, args.left), resolve_table(spark, args.right), args.keys
    ).show(truncate=False)


def _versions(args: Arguments) -> None:
    """List the versions of a lake table."""
    for version in _open_lake(args).table(args.table).versions():
        print(version.number, version.stamp, version.operation)


def _compact(args: Arguments) -> None:
    """Compact a lake table into well-sized files, merging any appended changes."""
    compact(_open_lake(args), args.table, args.cluster_by, args.files)


def _generate(args: Arguments) -> None:
    """Write synthetic payments to a lake."""
    payments.run(_open_lake(args), args.rows, args.as_of).show()


def _parser() -> argparse.ArgumentParser:
    data_options, lake_options, date_options, output_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data_options.add_argument("--data", required=True, help="folder of source tables")
    lake_options.add_argument(
        "--lake", required=True, help="folder of the jobs' tables and checkpoints"
    )
    date_options.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="reporting date; default today",
    )
    output_options.add_argument(
        "--out",
        help="new folder to write the result to, instead of showing its first rows",
    )
    output_options.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[Arguments], None],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _list)
    add_command("query", _query, data_options, output_options).add_argument(
        "name", choices=catalog.queries(), metavar="name"
    )
    add_command("sql", _sql, lake_options, output_options).add_argument("statement")
    add_command("versions", _versions, lake_options).add_argument("table")
    add_command("generate", _generate, lake_options, date_options).add_argument(
        "rows", type=int
    )

    run_parser = add_command("run", _run, data_options, lake_options, date_options)
    run_parser.add_argument("job", choices=catalog.JOBS)
    run_parser.add_argument(
        "--line-breaks",
        action="store_true",
        help="quoted values in CSV files may span lines",
    )

    stream_parser = add_command(
        "stream", _stream, data_options, lake_options, date_options
    )
    stream_parser.add_argument("name", choices=catalog.STREAMS)
    stream_parser.add_argument(
        "--every",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="time between looks; default %(default)s",
    )

    time_parser = add_command("time", _time, data_options)
    time_parser.add_argument("name", choices=catalog.queries(), metavar="name")
    time_parser.add_argument("--runs", type=int, default=3)

    profile_parser = add_command("profile", _profile)
    profile_parser.add_argument("table", help="a path, or the name of a catalog table")
    profile_parser.add_argument("--keys", nargs="+")
    profile_parser.add_argument("--top", type=int, default=20)
    profile_parser.add_argument("--plan", action="store_true")

    compare_parser = add_command("compare", _compare)
    compare_parser.add_argument("left")
    compare_parser.add_argument("right")
    compare_parser.add_argument("--keys", nargs="+", required=True)

    compact_parser = add_command("compact", _compact, lake_options)
    compact_parser.add_argument("table")
    compact_parser.add_argument("--cluster-by", nargs="+", default=[])
    compact_parser.add_argument("--files", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    with temporary_scratch():
        args.handler(args)
