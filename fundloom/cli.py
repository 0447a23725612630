"""Command-line interface: ``python -m fundloom <command> ...``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundloom.operators.recommend import ADMITTED_GRADES, recommend_funds
from fundloom.operators.reports import standard_reports
from fundloom.plans import analytics, deliveries, etl, exports, incremental
from fundloom.plans.fact_store import FactStore
from fundloom.plans.inputs import Inputs
from fundloom.plans.nav_feed import PriceStore, reconcile_nav_files
from fundloom.plans.platform import PlatformRun
from fundloom.queries import preparation, warehouse
from fundloom.queries.catalog import named_queries
from fundloom.session import build_session
from fundloom.sources.csv_files import write_csv
from fundloom.sources.extracts import read_table
from fundloom.sources.warehouse import Warehouse
from fundloom.streaming.base import FILE_FORMATS
from fundloom.streaming.prices import DrawdownMonitor, LatestNavTracker
from fundloom.streaming.transactions import (
    MonthlyFundFlows,
    SipGapAlerts,
    TransactionLoader,
)

MAX_DISPLAY_ROWS = 40
STREAMS_WITH_MASTER = {
    "transaction-load": TransactionLoader,
    "fund-flows": MonthlyFundFlows,
}
STREAMS = {
    **STREAMS_WITH_MASTER,
    "sip-gaps": SipGapAlerts,
    "nav-board": LatestNavTracker,
    "drawdowns": DrawdownMonitor,
}


def _run_query(
    spark: SparkSession, name: str, data_dir: str, csv: str | None, out_dir: str | None
) -> DataFrame | None:
    """Run a named query and show its first rows, or write the full result as CSV."""
    query = named_queries()[name]
    if out_dir and "out_dir" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{name} writes nothing besides its result; use --csv to keep that."
        )
    result_df = (
        query(spark, data_dir, out_dir=out_dir) if out_dir else query(spark, data_dir)
    )
    return write_csv(result_df, csv) if csv else result_df


def _run_pipeline(
    spark: SparkSession, raw_dir: str, out_dir: str, restart: bool
) -> DataFrame:
    """Refresh the warehouse and write all reports and analyses, or resume an interrupted run."""
    pipeline = PlatformRun(spark, raw_dir, out_dir)
    run_log_df = pipeline.run(restart)
    pipeline.fund_account()
    return run_log_df


def _lookup(
    spark: SparkSession, store_dir: str, what: str, code: str, first: date, last: date
) -> DataFrame:
    """Look up a fund's prices or transactions, or an investor's transactions, in a published fact store."""
    store = FactStore(spark, store_dir)
    if not store.is_loaded():
        raise FileNotFoundError(f"{store_dir} holds no published facts")
    if what == "investor":
        txns_df = store.investor_transactions(code)
        return txns_df.where(txns_df["date"].between(str(first), str(last))).orderBy(
            "date", "seq"
        )
    return (store.fund_prices if what == "prices" else store.fund_transactions)(
        code, first, last
    ).orderBy("date")


def _reconcile(spark: SparkSession, files_dir: str, data_dir: str) -> DataFrame:
    """Reconcile the per-scheme price files in one directory against the main price history in another."""
    return reconcile_nav_files(files_dir, Inputs(spark, data_dir).prices).orderBy(
        "file_name"
    )


def _export(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str,
    report: list[list[str]] | None,
) -> DataFrame:
    """Export the standard reports and any custom reports from a loaded warehouse as CSV."""
    return exports.export_reports(
        Warehouse(spark, warehouse_dir),
        out_dir,
        standard_reports() | dict(report or ()),
    )


def _dashboard(spark: SparkSession, warehouse_dir: str, out_dir: str) -> DataFrame:
    """Publish dashboard extracts from a loaded warehouse."""
    return exports.publish_dashboard(Warehouse(spark, warehouse_dir), out_dir)


def _merge(
    spark: SparkSession, delivery_dir: str, warehouse_dir: str, name: str
) -> DataFrame:
    """Merge a delivery's transactions and fund master into the warehouse, unless that name is already loaded."""
    inputs = Inputs(spark, delivery_dir)
    target_warehouse = Warehouse(spark, warehouse_dir)
    txns_df = read_table(
        spark, delivery_dir, "investor_transactions", number_rows=False
    )
    incremental.merge_batch(target_warehouse, name, txns_df, inputs.master)
    return target_warehouse.deliveries().orderBy("batch", ascending=False)


def _upsert(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Upsert a directory's feed responses into a price store, seeding a new store from its price history."""
    inputs = Inputs(spark, data_dir)
    store = PriceStore(spark, store_dir)
    if store.prices.next_batch() == 0:
        store.start_from(inputs.prices)
    store.upsert(inputs.raw("nav_payloads"))
    return store.read().groupBy("change_type").count()


def _recommend(
    spark: SparkSession, data_dir: str, appetite: str, picks: int
) -> DataFrame:
    """Recommend the funds with the highest reported Sharpe ratio for a risk appetite."""
    return recommend_funds(
        Inputs(spark, data_dir).performance, appetite, picks, strict=True
    )


def _run_stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    store_dir: str,
    master_dir: str | None,
    **options: str | None,
) -> DataFrame:
    """Run a streaming job on an input directory, either until it has caught up or on a trigger interval."""
    if job in STREAMS_WITH_MASTER and master_dir is None:
        raise ValueError(
            f"{job} needs --master-dir, the folder that holds the fund master."
        )
    static_dfs = (
        [Inputs(spark, master_dir).master] if job in STREAMS_WITH_MASTER else []
    )
    stream = STREAMS[job](spark, store_dir, *static_dfs)
    stream.start(inbox, **options).awaitTermination()
    return stream.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fundloom", description="Mutual-fund data jobs on Apache Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(handler).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    add_command("run", _run_pipeline, "raw_dir", "out_dir").add_argument(
        "--restart", action="store_true", help="don't resume"
    )
    add_command(
        "load", deliveries.load_csv_deliveries, "raw_dir", "out_dir", "quarantine_dir"
    )
    add_command(
        "refresh", etl.full_refresh, "raw_dir", "processed_dir", "warehouse_dir"
    )
    add_command("ingest", etl.ingest_directory, "raw_dir", "processed_dir")
    add_command("reconcile", _reconcile, "files_dir", "data_dir")
    add_command("assets", warehouse.aum_tracking, "data_dir", "out_dir")
    add_command("publish", warehouse.publish_fact_store, "data_dir", "out_dir")
    add_command("merge", _merge, "delivery_dir", "warehouse_dir", "name")
    export_parser = add_command("export", _export, "warehouse_dir", "out_dir")
    export_parser.add_argument(
        "--report", nargs=2, action="append", metavar=("NAME", "SQL")
    )
    add_command("dashboard", _dashboard, "warehouse_dir", "out_dir")
    add_command("land", preparation.land_nav_payloads, "data_dir", "out_dir")
    add_command("upsert", _upsert, "data_dir", "store_dir")
    add_command("performance", analytics.run_performance, "data_dir", "out_dir")
    add_command("insights", analytics.run_insights, "data_dir", "out_dir")
    add_command("charts", analytics.run_charts, "data_dir", "out_dir")

    lookup_parser = add_command("lookup", _lookup, "store_dir")
    lookup_parser.add_argument("what", choices=["prices", "transactions", "investor"])
    lookup_parser.add_argument("code", help="the fund's or the investor's code")
    lookup_parser.add_argument(
        "--first",
        type=date.fromisoformat,
        default=date.min,
        help="earliest date, as yyyy-MM-dd",
    )
    lookup_parser.add_argument(
        "--last",
        type=date.fromisoformat,
        default=date.max,
        help="latest date, as yyyy-MM-dd",
    )

    recommend_parser = add_command("recommend", _recommend, "data_dir")
    recommend_parser.add_argument("appetite", choices=list(ADMITTED_GRADES))
    recommend_parser.add_argument("--picks", type=int, default=3)

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=list(STREAMS))
    stream_parser.add_argument("inbox")
    stream_parser.add_argument("store_dir")
    stream_parser.add_argument("--master-dir", help="folder that holds the fund master")
    stream_parser.add_argument(
        "--file-format", choices=list(FILE_FORMATS), default="parquet"
    )
    stream_parser.add_argument(
        "--every",
        help='keep running and look for files at this interval, such as "1 minute"',
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("--csv", help="folder to write the whole result to")
    query_parser.add_argument(
        "--out-dir",
        help="folder for the files that the query writes besides its result",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and show its result."""
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    master = options.pop("master")
    try:
        result_df = handler(build_session(master), **options)
    except (FileNotFoundError, ValueError, etl.LoadError) as error:
        raise SystemExit(f"fundloom: {error}") from error
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
