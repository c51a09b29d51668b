"""Count rows per symbol across several tables in one aggregation, avoiding a chain of outer joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def count_rows_per_symbol(**tables: DataFrame) -> DataFrame:
    """Return one row per symbol found in any of ``tables``, with a row count column for each table."""
    tagged = (
        df.select("symbol", lit(name).alias("table")) for name, df in tables.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.unionByName, tagged).groupBy("symbol").agg(*counts)
