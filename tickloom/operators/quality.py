"""Data quality checks for daily bars and the tick feed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tickloom.defaults import LATENESS_MINUTES
from tickloom.functions.clock import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    is_weekend,
    micros_between,
    trading_day,
    utc_day,
)
from tickloom.functions.columns import all_of, total
from tickloom.operators.cleaning import nullify_non_finite
from tickloom.operators.joins import lookup_join
from tickloom.operators.measures import Lag, RunningMax, RunningSum
from tickloom.operators.series import Series
from tickloom.schemas import BAR_ORDER, BAR_VALUES
from tickloom.sources.quotes import HTTP_OK, HTTP_TOO_MANY_REQUESTS

MIN_PRICE = 0.01
OVERALL = "overall"


@dataclass(frozen=True)
class BarRule:
    """A validation rule for bars. ``broken`` is true on a violation and null where the rule cannot be evaluated.

    Rules without a ``category`` quarantine a bar but are excluded from the quality report.
    """

    name: str
    broken: Column
    category: str | None = None
    only_warns: bool = False


def bar_rules() -> list[BarRule]:
    """Return the validation rules, which read a bar's columns and the previous bar in the ``before`` struct."""
    low = col("low_price")
    high = col("high_price")
    close = col("current_price")

    def is_outside_range(price: Column) -> Column:
        return when(low.isNotNull() & high.isNotNull(), ~price.between(low, high))

    is_complete = all_of(col(name).isNotNull() for name in BAR_VALUES)
    prev_close_mismatch = col("prev_close_price") != col("before.current_price")
    return [
        BarRule("missing_value", ~is_complete, "completeness"),
        BarRule("low_not_below_high", low >= high, "range"),
        BarRule("open_outside_range", is_outside_range(col("open_price")), "range"),
        BarRule("close_outside_range", is_outside_range(close), "range"),
        BarRule("price_too_low", close < MIN_PRICE, "bounds"),
        BarRule("negative_volume", col("volume") < 0, "bounds"),
        BarRule(
            "prev_close_mismatch", prev_close_mismatch, "continuity", only_warns=True
        ),
        BarRule("weekend_bar", is_weekend(utc_day())),
        BarRule("repeated_day", utc_day() == utc_day("before.ts")),
    ]


def _with_previous_bar(bars: DataFrame) -> DataFrame:
    series = Series.of(nullify_non_finite(bars), BAR_ORDER)
    return series.measure(before=Lag(struct("ts", "current_price"))).rows


def validate_bars(bars: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column with the names of the rules that each bar violates."""
    violations = array_compact(
        array(*(when(rule.broken, rule.name) for rule in bar_rules()))
    )
    return _with_previous_bar(bars).select(
        *bars.columns, violations.alias("broken_rules")
    )


def build_bar_quality_report(bars: DataFrame) -> DataFrame:
    """Count checks, passes, warnings and failures, per category and overall."""
    rules = [rule for rule in bar_rules() if rule.category]
    rule_counts = _with_previous_bar(bars).agg(
        *(
            struct(
                count(r.broken).alias("made"), count_if(r.broken).alias("unmet")
            ).alias(r.name)
            for r in rules
        )
    )

    def summarize_category(category: str) -> Column:
        category_rules = [
            rule for rule in rules if category in (rule.category, OVERALL)
        ]
        checks = total(col(rule.name)["made"] for rule in category_rules)
        violations = total(col(rule.name)["unmet"] for rule in category_rules)
        warnings = total(
            col(rule.name)["unmet"] * int(rule.only_warns) for rule in category_rules
        )
        return struct(
            lit(category).alias("category"),
            checks.alias("checks"),
            (checks - violations).alias("passed"),
            warnings.alias("warnings"),
            (violations - warnings).alias("failed"),
            (violations == warnings).alias("ok"),
        )

    categories = [*dict.fromkeys(rule.category for rule in rules), OVERALL]
    return rule_counts.select(inline(array(*map(summarize_category, categories))))


def find_missing_days(bars: DataFrame) -> DataFrame:
    """Find weekdays with no bar within each symbol's history, and flag those missing for all symbols."""
    symbol_days = bars.select(
        "symbol", trading_day(utc_day()).alias("previous_day")
    ).distinct()
    # Days are deduplicated first, so each window partition holds at most one row per calendar day.
    day_pairs = symbol_days.withColumn(
        "next_day",
        lead("previous_day").over(Window.partitionBy("symbol").orderBy("previous_day")),
    )
    gaps = (
        day_pairs.where(col("next_day") > trading_day(date_add("previous_day", 1)))
        .withColumn(
            "_offset",
            explode(sequence(lit(1), datediff("next_day", "previous_day") - 1)),
        )
        .withColumn("missing_day", date_add("previous_day", "_offset"))
        .where(~is_weekend("missing_day"))
    )
    traded_days = symbol_days.select(
        col("previous_day").alias("missing_day"), lit(True).alias("_traded")
    ).distinct()
    return lookup_join(gaps, traded_days, ["missing_day"]).select(
        "symbol",
        "missing_day",
        "previous_day",
        "next_day",
        col("_traded").isNull().alias("market_wide"),
    )


def audit_late_ticks(ticks: DataFrame) -> DataFrame:
    """Report each symbol's out-of-order ticks and its lag behind the feed's running maximum event time."""
    feed = Series.of(ticks.withColumn("feed", lit(0)), ["tick_id"], key=["feed"])
    with_feed_ts = feed.measure(feed_ts=RunningMax("ts")).rows
    lag_micros = micros_between("ts", "feed_ts")
    lag_stats = with_feed_ts.groupBy("symbol").agg(
        count_if(lag_micros > LATENESS_MINUTES * MICROS_PER_MINUTE).alias(
            "over_one_hour"
        ),
        (F.max(lag_micros) / MICROS_PER_SECOND).alias("max_lag_seconds"),
    )
    with_newest_ts = (
        Series.of(ticks, ["tick_id"]).measure(newest_ts=RunningMax("ts")).rows
    )
    out_of_order_counts = with_newest_ts.groupBy("symbol").agg(
        count("*").alias("ticks"),
        count_if(col("newest_ts") > col("ts")).alias("out_of_order"),
    )
    return out_of_order_counts.join(lag_stats, "symbol")


def summarize_poll_health(polls: DataFrame) -> DataFrame:
    """Summarize poll outcomes and the longest streak of consecutive failures per symbol and UTC day."""
    status = col("http_status")
    outcomes = {
        "answered": status.eqNullSafe(HTTP_OK),
        "rate_limited": status == HTTP_TOO_MANY_REQUESTS,
        "no_response": status.isNull(),
        "other_errors": ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS),
    }
    series = Series.of(
        polls.withColumn("day", utc_day("polled_at")),
        ["polled_at", "poll_id"],
        key=["symbol", "day"],
    )
    # Gaps and islands: consecutive failures share the same running count of successful polls.
    streaks = (
        series.measure(answers_so_far=RunningSum(outcomes["answered"].cast("int")))
        .rows.groupBy("symbol", "day", "answers_so_far")
        .agg(
            count("*").alias("polls"),
            *(count_if(condition).alias(name) for name, condition in outcomes.items()),
        )
    )
    failures = col("polls") - col("answered")
    return streaks.groupBy("symbol", "day").agg(
        *(F.sum(name).alias(name) for name in ("polls", *outcomes)),
        (F.sum(failures) / F.sum("polls")).alias("failure_rate"),
        F.max(failures).alias("longest_failure_run"),
    )
