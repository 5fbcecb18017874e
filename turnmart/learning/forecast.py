"""Forecast one week of daily token usage for budgeting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from turnmart.functions.dates import start_day, utc_midnight
from turnmart.schema import TOKEN_COUNTS

DAYS_PER_WEEK = 7

# Weight given to the same weekday last week, to hedge against a change in weekly seasonality.
CARRY_OVER = 1 / 3


def forecast_week(
    turns: DataFrame, first_day: date, decay: float = 0.3, seasonal_decay: float = 0.95
) -> DataFrame:
    """Return forecast, actual and prior-week token counts for the seven days from ``first_day``.

    The weekly level is an exponentially weighted mean over all weeks with traffic, with each week
    weighted ``decay`` times the next. It is distributed across weekdays by their shares of the
    full history, which are much more stable than a single week's. These shares decay more slowly,
    by ``seasonal_decay``, which still suppresses turns misdated by decades due to a faulty clock.
    After a full week without traffic, the chatbot is assumed to be shut down. Turns on or after
    ``first_day`` do not affect the forecast.
    """
    origin = lit(first_day)
    horizon_end = utc_midnight(date_add(origin, DAYS_PER_WEEK))
    usage_df = turns.filter(col("timestamp_start") < horizon_end).select(
        datediff(start_day(), origin).alias("offset"),
        sum(zeroifnull(count) for count in TOKEN_COUNTS.values()).alias("tokens"),
    )
    calendar_df = turns.sparkSession.range(
        -DAYS_PER_WEEK, DAYS_PER_WEEK, numPartitions=1
    )
    daily_df = (
        usage_df.union(calendar_df.select(col("id").cast("int"), lit(0)))
        .groupBy("offset")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weeks_ago", -floor(col("offset") / DAYS_PER_WEEK))
    )

    # There is now at most one row per calendar day, so the unpartitioned window stays small.
    weeks_ago = col("weeks_ago")
    tokens = col("tokens")
    all_days = Window.partitionBy()
    past_tokens = when(weeks_ago > 0, greatest(tokens, lit(0)))
    active_days = count_if(past_tokens > 0).over(Window.partitionBy("weeks_ago"))
    weight = when(past_tokens > 0, F.pow(decay, weeks_ago))
    decayed = past_tokens * F.pow(seasonal_decay, weeks_ago)
    total_weight = F.sum(try_divide(weight, "busy_days")).over(all_days)
    is_active = bool_or((weeks_ago == 1) & (past_tokens > 0)).over(all_days)
    level = when(
        is_active, try_divide(F.sum(weight * past_tokens).over(all_days), total_weight)
    )

    def lagged_tokens(weeks: int) -> Column:
        return F.max(when(weeks_ago == weeks, tokens))

    smoothed = (1 - CARRY_OVER) * zeroifnull(F.sum("part"))
    return (
        daily_df.withColumn("busy_days", active_days)
        .withColumn("part", level * try_divide(decayed, F.sum(decayed).over(all_days)))
        .groupBy(date_add(origin, pmod("offset", lit(DAYS_PER_WEEK))).alias("day"))
        .agg(
            lagged_tokens(0).alias("actual_tokens"),
            lagged_tokens(1).alias("week_before_tokens"),
            (smoothed + CARRY_OVER * greatest(lagged_tokens(1), lit(0))).alias(
                "forecast_tokens"
            ),
        )
    )
