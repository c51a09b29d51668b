"""Validate, filter and deduplicate input data for downstream operators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, lower

from tickloom.functions.columns import all_of
from tickloom.functions.numeric import finite_or_null, is_finite, is_positive
from tickloom.operators.latest import get_earliest_per_key
from tickloom.schemas import BAR_PRICES


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(present: Iterable[str], required: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns that are missing."""
    present = set(present)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(f"Missing required columns: {', '.join(missing)}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def filter_by_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Keep rows that match ``symbol``, ignoring case."""
    return df.where(lower("symbol") == lower(lit(symbol)))


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Keep ticks or bars with a valid, positive price. Empty quotes arrive with a price of zero."""
    return df.where(is_positive("current_price"))


def filter_finite_bars(bars: DataFrame) -> DataFrame:
    """Keep bars whose five prices are all finite."""
    return bars.where(all_of(map(is_finite, BAR_PRICES)))


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep logged forecasts with a finite prediction and a valid, positive actual price."""
    return forecasts.where(is_finite("predicted_price") & is_positive("actual_price"))


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the first tick received per symbol and timestamp, adding a ``copies`` count and a price conflict flag."""
    price = col("current_price")
    prices_differ = ~F.min(price).eqNullSafe(F.max(price))
    partially_null = bool_or(price.isNull()) & bool_or(price.isNotNull())
    return get_earliest_per_key(
        nullify_non_finite(ticks),
        ["tick_id"],
        key=["symbol", "ts"],
        copies=count("*"),
        conflicting=prices_differ | partially_null,
    )
