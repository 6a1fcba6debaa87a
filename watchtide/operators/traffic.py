"""Platform load metrics: peak concurrent views and hourly traffic anomalies."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions.measures import is_view, sum_if
from watchtide.functions.times import (
    HOUR,
    epoch_seconds,
    from_epoch_seconds,
    timestamp_lit,
)
from watchtide.operators.ordered import bucket_index
from watchtide.operators.rollups import with_hour

BASELINE_DAYS = 7


def peak_concurrent_views(events: DataFrame) -> DataFrame:
    """Compute peak concurrent views and the time of the peak per region and day, measured at that day's view starts.

    Uses a sweep line: each view contributes +1 at its start and -1 at its end. The running sum is computed within
    each hour, and each hour's peak is then offset by the net change of all preceding hours.
    """
    deltas = (
        events.filter(is_view() & (F.col("duration_seconds") > 0))
        .withColumn("start", epoch_seconds("timestamp"))
        .selectExpr(
            "region",
            "stack(2, event_date, start, 1, NULL, start + duration_seconds, -1) AS (event_date, second, change)",
        )
        .groupBy("region", "event_date", "second")
        .agg(F.sum("change").alias("change"))
    )
    peak = F.max(F.struct("load", -F.col("second"), "second"))
    hourly_peaks = (
        deltas.withColumn("slot", bucket_index("second", HOUR))
        .withColumn(
            "load",
            F.sum("change").over(
                Window.partitionBy("region", "slot").orderBy("second")
            ),
        )
        .groupBy("region", "slot", "event_date")
        .agg(
            F.sum("change").alias("change"),
            peak["load"].alias("load"),
            peak["second"].alias("second"),
        )
    )
    preceding_hours = (
        Window.partitionBy("region")
        .orderBy("slot")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_peaks.withColumn(
            "load",
            F.col("load") + F.coalesce(F.sum("change").over(preceding_hours), F.lit(0)),
        )
        .filter(F.isnotnull("event_date"))
        .groupBy("region", "event_date")
        .agg(
            F.sum("change").alias("views"),
            peak["load"].alias("peak_concurrent"),
            from_epoch_seconds(peak["second"]).alias("peak_at"),
        )
    )


def throughput_anomalies(
    events: DataFrame,
    first_day: date,
    last_day: date,
    factor: float = 3,
    min_difference: int = 10,
) -> DataFrame:
    """Find hours, including empty ones, when a region's event count is over ``factor`` times above or below baseline.

    The baseline is the median of the same hour over the previous seven days. Each count is exploded to the hours
    whose baseline it contributes to, which yields rows for empty hours without a full region-by-hour calendar.
    """
    start = datetime.combine(first_day, time())
    end = datetime.combine(last_day + timedelta(days=1), time())
    event_time = F.col("timestamp")
    days_ago = F.col("days_ago")
    history = F.array(
        *(sum_if(days_ago == day, "count") for day in range(1, BASELINE_DAYS + 1))
    )
    count = F.col("events")
    baseline = F.col("baseline")
    return (
        with_hour(
            events.filter(
                (event_time >= timestamp_lit(start - timedelta(days=BASELINE_DAYS)))
                & (event_time < timestamp_lit(end))
            )
        )
        .groupBy("region", "hour")
        .count()
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
        .withColumn("hour", F.col("hour") + F.make_dt_interval(days_ago))
        .filter(
            (F.col("hour") >= timestamp_lit(start))
            & (F.col("hour") < timestamp_lit(end))
        )
        .groupBy("region", "hour")
        .agg(
            sum_if(days_ago == 0, "count").alias("events"),
            F.sort_array(history)[BASELINE_DAYS // 2].alias("baseline"),
        )
        .withColumn(
            "kind",
            F.when(count > factor * baseline, "spike").when(
                baseline > factor * count, "drop"
            ),
        )
        .filter(F.isnotnull("kind") & (F.abs(count - baseline) >= min_difference))
    )
