"""Run a query, a table maintenance job, or a streaming view."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import QUERIES
from tillroll.pizza.facts import store_order_facts
from tillroll.pizza.payroll import MAX_SHIFT_BREAK, store_courier_shifts
from tillroll.plans.loyalty import run_loyalty_reports
from tillroll.plans.pizza import run_pizza_reports
from tillroll.plans.subscriptions import run_subscription_reports
from tillroll.ratings.submissions import rating_append, rating_upsert
from tillroll.session import build_session
from tillroll.sources.partitioned import PARTITION_COLUMNS, store_partitioned_logs
from tillroll.sources.profile import column_completeness
from tillroll.sources.schemas import SchemaMismatch
from tillroll.sources.tables import load
from tillroll.streaming.courier_ratings import CourierRatings
from tillroll.streaming.current_plan import CurrentPlan
from tillroll.streaming.daily_profit import DailyProfit
from tillroll.streaming.hourly_volume import HourlyVolume
from tillroll.streaming.loyalty_points import LoyaltyPoints
from tillroll.streaming.partition_counts import PartitionCounts
from tillroll.streaming.pickup_matching import PickupMatching
from tillroll.subscriptions.billing import BILLED_UNTIL, store_billing_schedule
from tillroll.subscriptions.journeys import store_subscription_periods

REPORT_RUNNERS = {
    "loyalty": run_loyalty_reports,
    "pizza": run_pizza_reports,
    "subscriptions": run_subscription_reports,
}
STREAMING_VIEWS = {
    "hourly_volume": HourlyVolume,
    "pickup_matching": PickupMatching,
    "loyalty_points": LoyaltyPoints,
    "current_plan": CurrentPlan,
    "courier_ratings": CourierRatings,
    "daily_profit": DailyProfit,
    "partition_counts": PartitionCounts,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a single query."""
    result_df = QUERIES[args.name](spark, args.input)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _run_reports_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the recurring reports for a business, or resume an interrupted run."""
    return REPORT_RUNNERS[args.name](spark, args.input, args.output, args.refresh)


def _run_order_facts_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Rebuild the fact table of delivered orders, in full or for selected months."""
    tables = load(spark, args.input, "customer_orders", "runner_orders")
    return (
        store_order_facts(*tables, args.output, args.month)
        .groupBy("pickup_month")
        .count()
        .orderBy("pickup_month")
    )


def _run_shifts_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the courier shifts table."""
    shifts_df = store_courier_shifts(
        *load(spark, args.input, "runner_orders"), args.output, args.longest_break
    )
    return shifts_df.selectExpr(
        "count(*) AS shifts", "sum(deliveries) AS deliveries", "sum(pay) AS pay"
    )


def _run_periods_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the history table of subscription periods."""
    periods_df = store_subscription_periods(
        *load(spark, args.input, "subscriptions"), args.output
    )
    return periods_df.groupBy("plan_name").count()


def _run_billing_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the table of subscription charges."""
    charges_df = store_billing_schedule(
        *load(spark, args.input, "subscriptions"), args.output, args.until
    )
    return charges_df.groupBy("plan_name").count()


def _run_partition_logs_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Copy the five log tables into partitioned tables."""
    store_partitioned_logs(spark, args.input, args.output)
    return column_completeness(
        dict(zip(PARTITION_COLUMNS, load(spark, args.output, *PARTITION_COLUMNS)))
    )


def _run_append_ratings_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Append submitted ratings for new orders and quarantine the rest."""
    tables = load(spark, args.input, "rating_table", "rating_submissions")
    return rating_append(*tables, args.output).groupBy("outcome").count()


def _run_upsert_ratings_command(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Upsert submitted ratings, keeping the latest rating for each order."""
    tables = load(spark, args.input, "rating_table", "rating_submissions")
    return rating_upsert(*tables, args.output).groupBy("action").count()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming view."""
    view = STREAMING_VIEWS[args.name](spark, args.input, args.output)
    view.start(args.every).awaitTermination()
    return view.read()


def month(text: str) -> date:
    """Parse a YYYY-MM string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def minutes(text: str) -> timedelta:
    """Parse a number of minutes into a timedelta."""
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Command, requires_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=requires_output, help="where to store the result"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to print (default: 40)"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("query", _run_query_command, requires_output=False).add_argument(
        "name", help="one of those shown by 'list'"
    )
    reports_parser = add_command("reports", _run_reports_command)
    reports_parser.add_argument("name", choices=REPORT_RUNNERS)
    reports_parser.add_argument(
        "--refresh",
        action="store_true",
        help="also rebuild reports that are up to date",
    )
    add_command("order-facts", _run_order_facts_command).add_argument(
        "--month",
        type=month,
        action="append",
        help="rebuild only this month, as YYYY-MM; may be repeated",
    )
    add_command("shifts", _run_shifts_command).add_argument(
        "--longest-break",
        type=minutes,
        default=MAX_SHIFT_BREAK,
        help="the minutes of pause within a shift (default: 60)",
    )
    add_command("periods", _run_periods_command)
    add_command("billing", _run_billing_command).add_argument(
        "--until",
        type=date.fromisoformat,
        default=BILLED_UNTIL,
        help="the first day not billed (default: %(default)s)",
    )
    add_command("partition-logs", _run_partition_logs_command)
    add_command("append-ratings", _run_append_ratings_command)
    add_command("upsert-ratings", _run_upsert_ratings_command)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMING_VIEWS)
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "query" and args.name not in QUERIES:
        parser.error(f"there is no query {args.name!r}; 'tillroll list' shows them all")
    else:
        try:
            args.run(build_session(), args).show(args.rows, truncate=100)
        except (FileExistsError, FileNotFoundError, SchemaMismatch) as error:
            parser.exit(1, f"tillroll: {error}\n")
