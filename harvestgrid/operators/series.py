"""Keyed series operators: detrending, lag differences, spans.

Every operator takes explicit ``keys`` and an ``order`` column, because a
DataFrame has no row order; each is a window partitioned by the keys, so
series are processed in parallel and no window spans the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def detrend_series(df: DataFrame, keys: list[str], order: str, col: str = "value") -> DataFrame:
    """Adds ``trend`` (least-squares line of ``col`` on the row position
    t = 0..n-1, gaps in time ignored) and ``detrended`` = col - trend.
    A one-row series has trend = value."""
    wo = Window.partitionBy(*keys).orderBy(order)
    w = Window.partitionBy(*keys)
    pos = df.withColumn("__t", (F.row_number().over(wo) - 1).cast("double"))
    slope = F.coalesce(F.regr_slope(col, "__t").over(w), F.lit(0.0))
    trend = F.avg(col).over(w) + slope * (F.col("__t") - F.avg("__t").over(w))
    out = pos.withColumn("trend", trend)
    return out.withColumn("detrended", F.col(col) - F.col("trend")).drop("__t")


def lag_differences(df: DataFrame, keys: list[str], order: str, col: str = "value",
                    lags: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """x(t) - x(t-k) and ln x(t) - ln x(t-k) for each lag k (rows k back,
    not k-th order differencing). Rows without k earlier rows are dropped;
    the log difference is NULL unless both values are positive."""
    wo = Window.partitionBy(*keys).orderBy(order)
    x = F.col(col)
    with_prev = df.select(*keys, order, col,
                          *[F.lag(col, k).over(wo).alias(f"__p{k}") for k in lags])
    parts = []
    for k in lags:
        prev = F.col(f"__p{k}")
        parts.append(F.struct(
            F.lit(k).alias("lag"), (x - prev).alias("diff"),
            F.when((x > 0) & (prev > 0), F.log(x) - F.log(prev)).alias("log_diff"),
            prev.isNotNull().alias("has_prev")))
    exploded = with_prev.select(*keys, order, F.explode(F.array(*parts)).alias("d"))
    return (exploded.filter(F.col("d.has_prev"))
            .select(*keys, order, F.col("d.lag").alias("lag"), F.col("d.diff").alias("diff"),
                    F.col("d.log_diff").alias("log_diff")))


def restrict_years(df: DataFrame, time_col: str, first_year: int | None,
                   last_year: int | None) -> DataFrame:
    """Rows whose year lies in [first_year, last_year] (inclusive)."""
    if first_year is None or last_year is None:
        return df.filter(F.lit(False))
    return df.filter(F.year(time_col).between(first_year, last_year))
