"""Queries that run each streaming view over all available input, writing to a new work folder."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import new_work_folder
from tillroll.sources.partitioned import store_partitioned_logs
from tillroll.streaming.courier_ratings import CourierRatings
from tillroll.streaming.current_plan import CurrentPlan
from tillroll.streaming.daily_profit import DailyProfit
from tillroll.streaming.hourly_volume import HourlyVolume
from tillroll.streaming.loyalty_points import LoyaltyPoints
from tillroll.streaming.partition_counts import PartitionCounts
from tillroll.streaming.pickup_matching import PickupMatching


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas per hour and type from the order line stream."""
    return HourlyVolume(
        spark, data_dir, new_work_folder(spark, "stream_hourly_volume")
    ).catch_up()


def stream_pickup_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's pickup delay from the order line and pickup streams."""
    return PickupMatching(
        spark, data_dir, new_work_folder(spark, "stream_pickup_matching")
    ).catch_up()


def stream_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's points balance from the purchase stream."""
    return LoyaltyPoints(
        spark, data_dir, new_work_folder(spark, "stream_loyalty_points")
    ).catch_up()


def stream_current_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's current and previous plan from the plan change stream."""
    return CurrentPlan(
        spark, data_dir, new_work_folder(spark, "stream_current_plan")
    ).catch_up()


def stream_courier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's mean rating from the rating submission stream."""
    return CourierRatings(
        spark, data_dir, new_work_folder(spark, "stream_courier_ratings")
    ).catch_up()


def stream_daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, courier pay and profit from the order line and pickup streams."""
    return DailyProfit(
        spark, data_dir, new_work_folder(spark, "stream_daily_profit")
    ).catch_up()


def partitioned_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partitioned copies of the five log tables and return batch and streaming row counts per partition."""
    partitioned_dir = new_work_folder(spark, "partitioned_logs")
    store_partitioned_logs(spark, data_dir, partitioned_dir)
    return PartitionCounts(
        spark, partitioned_dir, new_work_folder(spark, "partition_counts")
    ).reconciled()
