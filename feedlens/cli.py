"""Fetch the public-health feeds, load them and run jobs on them."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedlens.catalog import jobs
from feedlens.plans.ingestion.fetching import fetch_feeds
from feedlens.session import build_session
from feedlens.sources.tables import register_tables


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    fetch = subparsers.add_parser("fetch", help="land one run of all feeds")
    fetch.add_argument("data_dir", help="folder of the landing table")
    fetch.add_argument(
        "--run-id", type=int, help="default: the UTC time as yyyymmddhhmmss"
    )
    fetch.add_argument("--limit", type=int, help="records per feed; default: all")
    fetch.set_defaults(command=_fetch)

    run = subparsers.add_parser("run", help="run one job and show its result")
    run.add_argument(
        "job", choices=sorted(set(jobs()) - {fetch_feeds.__name__}), metavar="job"
    )
    run.add_argument(
        "data_dir", help="folder of the input tables, or landing folder of a stream"
    )
    run.add_argument("--output-dir", help="folder of the tables that the job keeps")
    run.set_defaults(command=_run)

    sql = subparsers.add_parser("sql", help="query the tables with Spark SQL")
    sql.add_argument("data_dir", help="folder of the tables")
    sql.add_argument("query")
    sql.set_defaults(command=_sql)

    for subparser in (run, sql):
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as new Parquet"
        )
        subparser.add_argument("--rows", type=int, default=20, help="rows to show")
    return parser


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=False)


def _list(options: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:<29}{inspect.getdoc(job).splitlines()[0]}")


def _fetch(options: argparse.Namespace) -> None:
    requests = fetch_feeds(
        build_session(), options.data_dir, options.run_id, options.limit
    )
    summary = requests.groupBy("feed_name", "outcome").agg(
        {"*": "count", "n_records": "sum"}
    )
    summary.orderBy("feed_name", "outcome").show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_kwargs = {}
    if "output_dir" in inspect.signature(job).parameters:
        if not options.output_dir:
            raise SystemExit(f"{options.job} keeps tables, so it needs --output-dir")
        job_kwargs["output_dir"] = options.output_dir
    elif options.output_dir:
        raise SystemExit(
            f"{options.job} keeps no tables; use --save to write its result"
        )

    _output_result(job(build_session(), options.data_dir, **job_kwargs), options)


def _sql(options: argparse.Namespace) -> None:
    spark = build_session()
    register_tables(spark, options.data_dir)
    _output_result(spark.sql(options.query), options)


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlens").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)
