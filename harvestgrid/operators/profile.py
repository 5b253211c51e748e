"""Table profiling: schema, null, distinct and frequency reports.

Each report is a single aggregate over the table (partial aggregation on
every executor, one small final merge), reshaped into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot_one_row(row_df: DataFrame, names: list[str], value_name: str) -> DataFrame:
    """Turn a one-row aggregate with one column per input column into rows
    (column_name, value)."""
    return row_df.unpivot([], names, "column_name", value_name)


def table_info(df: DataFrame) -> DataFrame:
    """Position, type, non-null count per column, and the row count."""
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(names)])
    types = {f"c{i}": df.schema[c].dataType.simpleString() for i, c in enumerate(names)}
    cols = [f"c{i}" for i in range(len(names))]
    long = agg.unpivot(["__n"], cols, "slot", "n_non_null")
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f"c{i}", c, types[f"c{i}"]) for i, c in enumerate(names)],
        "position int, slot string, column_name string, data_type string")
    return (long.join(F.broadcast(meta), "slot")
            .select("position", "column_name", "data_type",
                    F.col("n_non_null").cast("bigint").alias("n_non_null"),
                    F.col("__n").cast("bigint").alias("n_rows")))


def null_counts(df: DataFrame, nonzero_only: bool = True) -> DataFrame:
    """Missing values per column; columns without any are left out."""
    names = df.columns
    agg = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in names])
    out = _unpivot_one_row(agg, names, "n_null").select(
        "column_name", F.col("n_null").cast("bigint").alias("n_null"))
    return out.filter(F.col("n_null") > 0) if nonzero_only else out


def _column_values(df: DataFrame) -> DataFrame:
    """Every cell as a narrow row (column_name, v), its value as text."""
    names = df.columns
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in names]).unpivot(
        [], [f"`{c}`" for c in names], "column_name", "v")


def distinct_counts(df: DataFrame, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column, exact or HyperLogLog++."""
    cells = _column_values(df)
    if approx:
        counts, zero = cells.groupBy("column_name").agg(
            F.approx_count_distinct("v", rsd).cast("double").alias("n_distinct")), 0.0
    else:
        counts, zero = cells.distinct().groupBy("column_name").agg(F.count("v").alias("n_distinct")), 0
    full = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return full.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(zero)).alias("n_distinct"))


def value_counts(df: DataFrame, col: str, name: str = "n_rows") -> DataFrame:
    """Frequency table of one column; NULL is left out."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(name)))


def column_verdicts(df: DataFrame) -> DataFrame:
    """Per column: distinct non-null values and a verdict -- 'empty' (all
    NULL), 'any_null' (some NULL), 'constant' (one value, no NULL) or
    'keep'. Rows are reduced to distinct values before they are counted."""
    values = _column_values(df).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("column_name").agg(
        F.count("v").alias("n_distinct"), F.count_if(F.col("v").isNull()).alias("nulls"))
    full = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    d = F.coalesce("n_distinct", F.lit(0))
    verdict = (F.when(d == 0, "empty").when(F.col("nulls") > 0, "any_null")
               .when(d == 1, "constant").otherwise("keep"))
    return full.join(counts, "column_name", "left").select(
        "column_name", d.alias("n_distinct"), verdict.alias("verdict"))


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop each column holding any NULL (one aggregate, then a select)."""
    nulls = null_counts(df, nonzero_only=True).collect()
    gone = {r["column_name"] for r in nulls}
    return df.select(*[f"`{c}`" for c in df.columns if c not in gone])


def drop_constant_columns(df: DataFrame, protect: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Drop columns with exactly one distinct non-null value; returns the
    narrowed frame and the dropped names. ``protect`` keeps key columns."""
    protect = set(protect or [])
    verdicts = column_verdicts(df).collect()
    gone = [r["column_name"] for r in verdicts
            if r["n_distinct"] == 1 and r["column_name"] not in protect]
    return df.select(*[f"`{c}`" for c in df.columns if c not in gone]), gone
