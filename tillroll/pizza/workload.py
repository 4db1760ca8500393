"""Peak concurrent orders, for kitchen and courier capacity planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import hour_start
from tillroll.operators.sequences import with_running_total
from tillroll.operators.skew import find_hot_keys
from tillroll.sources.folders import materialize

# Target number of orders whose events one task sorts, independent of the session's shuffle partition count.
ORDERS_PER_TASK = 1_000_000


def peak_open_orders(deliveries: DataFrame) -> DataFrame:
    """Return the peak number of waiting and in-transit orders for each clock hour in which a wait or ride starts.

    `deliveries` is the result of `facts.order_facts`. Intervals are half-open, [start, end), and count only if they
    have a positive length. This is a sweep line: each interval becomes a +1 and a -1 event, whose running total is
    the number of open orders, so cost is independent of interval length. Events are summed within time buckets,
    then across them.
    """
    times = materialize(deliveries.select("order_time", "pickup_time", "duration"))
    num_partitions = max(
        times.count() // ORDERS_PER_TASK + 1,
        times.sparkSession.sparkContext.defaultParallelism,
    )
    buckets = _summarize_buckets(
        _with_time_buckets(_build_delta_events(times)).repartition(
            num_partitions, "stretch"
        )
    )
    running_totals = with_running_total(
        materialize(buckets), ["riding"], ["stretch"], F.col("change"), "before"
    )
    is_riding = F.col("riding")
    peak = F.col("before") + F.col("rise")
    hourly_peaks = running_totals.groupBy(
        hour_start("stretch").alias("hour_start")
    ).agg(
        F.max(F.when(~is_riding, peak)).alias("peak_waiting"),
        F.max(F.when(is_riding, peak)).alias("peak_riding"),
        F.bool_or("opens").alias("reported"),
    )
    return hourly_peaks.where("reported").drop("reported")


def _build_delta_events(times: DataFrame) -> DataFrame:
    """Explode orders into events with a `time`, `waits` and `rides` deltas, and an `opens` flag for interval starts."""
    order_time = F.col("order_time")
    pickup_time = F.col("pickup_time")
    arrival_time = pickup_time + F.make_dt_interval(mins=F.col("duration"))
    wait_delta = F.when(order_time < pickup_time, 1).otherwise(0)
    ride_delta = F.when(pickup_time < arrival_time, 1).otherwise(0)
    event_array = F.array(
        _delta_event(order_time, wait_delta, F.lit(0)),
        _delta_event(pickup_time, -wait_delta, ride_delta),
        _delta_event(arrival_time, F.lit(0), -ride_delta),
    )
    waits, rides = F.col("waits"), F.col("rides")
    events = times.select(F.inline(event_array)).where((waits != 0) | (rides != 0))
    return events.withColumn("opens", (waits > 0) | (rides > 0))


def _delta_event(time: Column, wait_delta: Column, ride_delta: Column) -> Column:
    return F.struct(
        time.alias("time"), wait_delta.alias("waits"), ride_delta.alias("rides")
    )


def _with_time_buckets(steps: DataFrame) -> DataFrame:
    """Add each event's bucket start as `stretch`: its hour, or its timestamp if the hour is too large for one task."""
    steps = steps.withColumn("stretch", hour_start("time"))
    hot_keys = find_hot_keys(steps, ["stretch"])
    if not hot_keys:
        return steps
    totals_by_timestamp = (
        steps.where(hot_keys.holds_row())
        .groupBy("time")
        .agg(
            F.sum("waits").alias("waits"),
            F.sum("rides").alias("rides"),
            F.bool_or("opens").alias("opens"),
        )
    )
    return steps.where(~hot_keys.holds_row()).unionByName(
        totals_by_timestamp.withColumn("stretch", F.col("time"))
    )


def _summarize_buckets(steps: DataFrame) -> DataFrame:
    """Return the net `change` in open orders and the maximum running total (`rise`) per bucket and interval type."""
    # A range frame includes all events with the same timestamp.
    running_window = (
        Window.partitionBy("stretch")
        .orderBy("time")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = steps.withColumns(
        {
            f"{delta_col}_rise": F.sum(delta_col).over(running_window)
            for delta_col in ("waits", "rides")
        }
    )
    # Orders already open before the first event count towards this hour, unless that event is exactly on the hour.
    initial_rise = F.when(F.min("time") > hour_start("stretch"), 0)

    def summarize_deltas(delta_col: str) -> Column:
        max_rise = F.greatest(F.max(f"{delta_col}_rise"), initial_rise)
        return F.struct(
            F.lit(delta_col == "rides").alias("riding"),
            F.sum(delta_col).alias("change"),
            max_rise.alias("rise"),
        )

    summaries = F.array(summarize_deltas("waits"), summarize_deltas("rides"))
    buckets = running_totals.groupBy("stretch").agg(
        F.bool_or("opens").alias("opens"), summaries.alias("kinds")
    )
    return buckets.select("stretch", "opens", F.inline("kinds"))
