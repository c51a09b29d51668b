"""Dashboard tables. The current time is a parameter or the latest tick timestamp, never the wall clock."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    lead,
    lit,
    min_by,
    stddev_pop,
    struct,
    substring_index,
    when,
)

from tickloom.functions import advice
from tickloom.functions.clock import (
    MARKET_ZONE,
    MICROS_PER_MINUTE,
    is_market_open,
    micros_between,
    minutes_before,
    trading_day,
    utc_day,
    to_local_timestamp,
)
from tickloom.functions.numeric import (
    clamp,
    finite_or_null,
    is_positive,
    percent_change,
    percent_of,
)
from tickloom.operators.cleaning import (
    nullify_non_finite,
    filter_by_symbol,
    filter_valid_prices,
)
from tickloom.operators.indicators import price_series
from tickloom.operators.joins import lookup_join
from tickloom.operators.latest import (
    get_last_n_per_key,
    get_latest_per_key,
    get_max_timestamp,
)
from tickloom.operators.measures import RowNumber, Lag
from tickloom.operators.series import Series
from tickloom.operators.signals import with_current_confidence
from tickloom.schemas import BAR_INPUTS, BAR_ORDER, METRIC_ORDER, TICK_ORDER

# Current volatility is 0.8 times the standard deviation of returns over the last ten closes, clamped to these limits.
_VOLATILITY_CLOSES = 10
_VOLATILITY_DAMPING = 0.8
_VOLATILITY_LIMITS = (0.005, 0.03)


def build_dashboard_header(
    listings: DataFrame,
    ticks: DataFrame,
    metrics: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each listed symbol's latest price and volume, change since the previous close, and model confidence.

    If ``as_of`` is given, later ticks and metrics are ignored. A symbol with no price before the current day
    uses its first price as the previous close.
    """
    now = lit(as_of) if as_of else get_max_timestamp(ticks)
    if as_of:
        ticks = ticks.where(col("ts") <= now)
        metrics = metrics.where(col("ts") <= now)
    quote = struct(
        *TICK_ORDER, "current_price", finite_or_null("volume").alias("volume")
    )
    latest_quote = F.max(quote)
    prev_close = coalesce(F.max(when(col("_earlier_day"), quote)), F.min(quote))
    quote_summary = (
        filter_valid_prices(ticks)
        .withColumn("_earlier_day", utc_day() < utc_day(now))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("data_points"),
            latest_quote["ts"].alias("last_ts"),
            latest_quote["current_price"].alias("current_price"),
            latest_quote["volume"].alias("volume"),
            prev_close["current_price"].alias("prev_close"),
        )
    )
    labels = listings.select(
        "symbol", concat_ws(" - ", "symbol", "company_name").alias("label")
    )
    header = labels.join(quote_summary, "symbol", "left").withColumns(
        {
            "data_points": coalesce("data_points", lit(0)),
            "change_pct": percent_change("current_price", "prev_close"),
        }
    )
    return with_current_confidence(header, metrics)


def get_symbol_history(symbol: str, ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Return all ticks for a symbol, matched case-insensitively and numbered in time order."""
    # A case-insensitive predicate prevents file skipping, so collect the few case variants with a
    # single-column scan and filter on those exact values.
    case_variants = (
        filter_by_symbol(ticks, symbol).select("symbol").distinct().collect()
    )
    symbol_filter = col("symbol").isin([row.symbol for row in case_variants])
    symbol_ticks = nullify_non_finite(ticks.where(symbol_filter)).withColumn(
        "selection", lit(0)
    )
    history = Series.of(symbol_ticks, TICK_ORDER, key=["selection"]).measure(
        position=RowNumber()
    )
    return lookup_join(history.rows, listings.where(symbol_filter)).select(
        "tick_id", "position", "symbol", "company_name", "ts", "current_price", "volume"
    )


def summarize_collection(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize the tick count, time range, price range and mean volume of each quoted symbol."""
    valid_price = when(is_positive("current_price"), col("current_price"))
    summary = ticks.groupBy("symbol").agg(
        F.count("*").alias("data_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(valid_price).alias("priced_points"),
        F.min(valid_price).alias("min_price"),
        F.max(valid_price).alias("max_price"),
        avg(finite_or_null("volume")).alias("avg_volume"),
    )
    return summary.join(
        listings.withColumn("listed", lit(True)), "symbol", "left"
    ).select(
        "symbol",
        col("listed").isNotNull().alias("listed"),
        "company_name",
        *summary.columns[1:]
    )


def select_chart_ticks(
    ticks: DataFrame, hours: int = 24, fallback_count: int = 30
) -> DataFrame:
    """Select ticks from the last ``hours`` hours, or the latest ``fallback_count`` ticks for symbols with none."""
    is_recent = col("ts") > minutes_before(get_max_timestamp(ticks), hours * 60)
    ticks = nullify_non_finite(ticks.drop("open_price"))
    recent_ticks = ticks.where(is_recent)
    fallback_ticks = get_last_n_per_key(
        ticks.where(~is_recent), fallback_count, TICK_ORDER
    ).join(recent_ticks.select("symbol").distinct(), "symbol", "left_anti")
    return recent_ticks.withColumn("is_fallback", lit(False)).unionByName(
        fallback_ticks.drop("recency").withColumn("is_fallback", lit(True))
    )


def daily_stat_columns() -> list[Column]:
    """Return columns for the change from the previous close and the percent distance from the day's high and low."""
    price = col("current_price")
    high = col("high_price")
    return [
        (price - col("prev_close_price")).alias("daily_change"),
        percent_change(price, "prev_close_price").alias("daily_change_pct"),
        percent_of(high - price, high).alias("pct_from_high"),
        percent_change(price, "low_price").alias("pct_from_low"),
    ]


def build_statistics_panel(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar with its daily change and distance from the day's high and low."""
    price = col("current_price")
    latest_bars = get_latest_per_key(
        nullify_non_finite(bars.drop("volume")),
        BAR_ORDER,
        data_points=F.count("*"),
        not_changing=(F.count(price) > 1) & (F.min(price) == F.max(price)),
    )
    last_ts = col("ts").alias("last_ts")
    return latest_bars.select(
        "symbol",
        "data_points",
        last_ts,
        price,
        *BAR_INPUTS,
        *daily_stat_columns(),
        "not_changing"
    )


def compute_current_volatility(bars: DataFrame) -> DataFrame:
    """Compute volatility from recent close-to-close returns for each symbol with enough valid closes."""
    recent_bars = get_last_n_per_key(
        filter_valid_prices(bars), _VOLATILITY_CLOSES, BAR_ORDER
    )
    prev_close = lead("current_price").over(
        Window.partitionBy("symbol").orderBy("recency")
    )
    return (
        recent_bars.withColumn("step", (col("current_price") - prev_close) / prev_close)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("closes"),
            F.max("ts").alias("last_ts"),
            min_by("current_price", "recency").alias("last_price"),
            stddev_pop("step").alias("return_std"),
        )
        .where(col("closes") == _VOLATILITY_CLOSES)
        .drop("closes")
        .withColumn(
            "volatility",
            clamp(_VOLATILITY_DAMPING * col("return_std"), *_VOLATILITY_LIMITS),
        )
    )


def price_change_time(previous_price: Column) -> Column:
    """Return the row's timestamp if its price differs from ``previous_price``, otherwise null."""
    return when(col("current_price") != previous_price, col("ts"))


def compute_price_freshness(ticks: DataFrame) -> DataFrame:
    """Report when each symbol's price last changed, and flag prices that have never changed."""
    series = price_series(ticks).measure(previous_price=Lag("current_price"))
    symbol_stats = series.rows.groupBy("symbol").agg(
        F.count("*").alias("data_points"),
        F.max("ts").alias("last_ts"),
        series.last(col("current_price")).alias("last_price"),
        F.max(price_change_time(col("previous_price"))).alias("last_change_ts"),
    )
    minutes_since_change = (
        micros_between("last_change_ts", "last_ts") / MICROS_PER_MINUTE
    )
    return symbol_stats.withColumns(
        {
            "minutes_since_change": minutes_since_change,
            "display_unit": when(minutes_since_change < 60, "mins").when(
                minutes_since_change >= 60, "hours"
            ),
            "not_changing": (col("data_points") > 1) & col("last_change_ts").isNull(),
        }
    )


def flag_market_hours(ticks: DataFrame) -> DataFrame:
    """Return each tick's exchange-local time, market-open flag and trading day."""
    local_ts = col("_clock")
    return ticks.withColumn("_clock", to_local_timestamp("ts", MARKET_ZONE)).select(
        "tick_id",
        "symbol",
        "ts",
        substring_index(local_ts.cast("string"), ".", 1).alias("local_time"),
        is_market_open(local_ts).alias("is_market_open"),
        trading_day(local_ts.cast("date")).alias("trading_day"),
    )


def get_recent_forecasts(
    ticks: DataFrame, forecasts: DataFrame, count: int = 10
) -> DataFrame:
    """Left join ticks to their forecasts and return the latest ``count`` rows per symbol.

    Every tick yields at least one row, so only the latest ``count`` ticks and ``count`` forecasts per tick can
    appear in the result. Both sides are filtered to those rows before the join.
    """
    join_keys = ["symbol", "ts"]
    ticks = get_last_n_per_key(ticks, count, TICK_ORDER).drop("recency")
    forecasts = get_last_n_per_key(
        forecasts, count, ["prediction_id"], key=join_keys
    ).drop("recency")
    latest_pairs = get_last_n_per_key(
        ticks.join(forecasts, join_keys, "left"), count, [*TICK_ORDER, "prediction_id"]
    )
    return nullify_non_finite(
        latest_pairs.select(
            "symbol",
            "recency",
            "tick_id",
            "ts",
            "current_price",
            "prediction_id",
            "predicted_price",
        )
    )


def build_model_panel(metrics: DataFrame) -> DataFrame:
    """Return each symbol's latest metrics, the derived confidence and the headline metric to display."""
    latest_metrics = get_latest_per_key(
        nullify_non_finite(metrics), METRIC_ORDER, entries=F.count("*")
    )
    return latest_metrics.select(
        "symbol",
        "entries",
        col("ts").alias("trained_at"),
        "mse",
        "r2",
        "prediction_accuracy",
        "samples",
        advice.confidence("r2", "prediction_accuracy").alias("confidence"),
        when(col("prediction_accuracy").isNull(), "samples")
        .otherwise("accuracy")
        .alias("headline"),
    )
