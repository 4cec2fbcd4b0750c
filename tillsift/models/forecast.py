"""Forecast daily falsely declined orders per state, to plan staffing for follow-up."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    greatest,
    least,
    lit,
    median,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
)

from tillsift.functions.aggregates import any_true
from tillsift.functions.periods import (
    DAY,
    REPORT_YEAR,
    add_micros,
    utc_date,
    year_start,
)
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import join_lookup
from tillsift.plans.reporting.report import filter_false_declines
from tillsift.runtime.scratch import materialize
from tillsift.sources.tables import read_sales, read_table

HISTORY_DAYS = 364
HORIZON_DAYS = 28
# Cap daily counts at this fraction plus this many Poisson deviations above the weekday median.
PEAK_SHARE = 0.25
PEAK_DEVIATIONS = 3


def _weekday_column() -> Column:
    return pmod("day", 7).alias("weekday")


def _count_daily_declines(
    orders: DataFrame,
    payments: DataFrame,
    year: int,
    horizon_days: int,
    history_days: int,
) -> DataFrame:
    """Count falsely declined order ids by state and ``day``, where day 0 starts the next year.

    ``n_known`` counts only those whose decline was processed before the year ended.
    """
    forecast_start = year_start(year + 1)
    created_at = col("data_criacao")
    false_declines = (
        filter_false_declines(payments)
        .groupBy("id_pedido")
        .agg(any_true(col("data_processamento") < forecast_start).alias("known"))
    )
    in_date_range = (created_at >= add_micros(forecast_start, -history_days * DAY)) & (
        created_at < add_micros(forecast_start, horizon_days * DAY)
    )
    day_offset = date_diff(utc_date(created_at), utc_date(forecast_start)).alias("day")
    orders_in_range = (
        filter_not_null(orders, "uf")
        .filter(in_date_range)
        .select("id_pedido", "uf", day_offset)
    )
    return (
        join_lookup(orders_in_range, false_declines, "id_pedido")
        .distinct()
        .groupBy("uf", "day")
        .agg(count("*").alias("n_actual"), count_if("known").alias("n_known"))
    )


def _fit_weekday_trends(history: DataFrame) -> DataFrame:
    """Fit a linear trend to the national daily counts for each weekday.

    Days without a decline count as zero. Sales peaks and outages are clipped, as they do not recur.
    """
    first_day = coalesce(F.min("day"), lit(-1))
    calendar = history.select(explode(sequence(first_day, lit(-1))).alias("day"))
    national_counts = (
        history.unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(coalesce(F.sum("n_known"), lit(0)).alias("n"))
        .select("day", _weekday_column(), "n")
    )
    weekday_median = median("n").over(Window.partitionBy("weekday"))
    upper_bound = weekday_median * (1 + PEAK_SHARE) + PEAK_DEVIATIONS * sqrt(
        weekday_median + 1
    )
    return (
        national_counts.withColumn("n", least("n", upper_bound))
        .groupBy("weekday")
        .agg(
            coalesce(regr_intercept("n", "day"), avg("n")).alias("level"),
            coalesce(regr_slope("n", "day"), lit(0.0)).alias("slope"),
        )
    )


def forecast_declines(
    orders: DataFrame,
    payments: DataFrame,
    states: DataFrame,
    year: int,
    horizon_days: int = HORIZON_DAYS,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Forecast the days after ``year`` from data known at year end, alongside the actual counts.

    A single state has too few declines to fit its own trend, so its forecast is its share of past
    declines times the national weekday trend. Both are estimated from orders in the last
    ``history_days`` before the forecast, since older data would dampen a growing trend.
    """
    counts = materialize(
        _count_daily_declines(orders, payments, year, horizon_days, history_days),
        "counts",
    )
    history = counts.filter((col("day") < 0) & (col("n_known") > 0))
    national_total = history.agg(F.sum("n_known")).scalar()
    state_shares = (
        history.groupBy("uf")
        .agg(F.sum("n_known").alias("n"))
        .select("uf", try_divide("n", national_total).alias("share"))
    )
    state_days = states.select(
        "uf", explode(sequence(lit(0), lit(horizon_days - 1))).alias("day")
    )
    prediction = col("share") * (col("level") + col("slope") * col("day"))
    return (
        state_days.select("*", _weekday_column())
        .join(_fit_weekday_trends(history), "weekday", "left")
        .join(state_shares, "uf", "left")
        .join(counts.filter(col("day") >= 0), ["uf", "day"], "left")
        .select(
            "uf",
            date_add(lit(date(year + 1, 1, 1)), "day").alias("order_date"),
            coalesce("n_actual", lit(0)).alias("n_actual"),
            greatest(prediction, lit(0.0)).alias("forecast"),
        )
    )


def false_decline_forecast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast daily falsely declined orders per state for the four weeks after ``year``."""
    states = read_table(spark, data_dir, "estados")
    return forecast_declines(*read_sales(spark, data_dir), states, year)
