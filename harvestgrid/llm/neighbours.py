"""The next row of a table in descending key order, without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, columns: list[str], ranges: int) -> DataFrame:
    """``df`` with ``next_<column>`` for each of ``columns``, taken from the row
    with the next smaller ``key``; the row with the least key gets that of the
    greatest, so a single row gets its own.

    Rows are dealt into ``ranges`` ranges of the key. The head of each range is
    also sent to the range above as a guest, which is where that range's last
    row finds its successor. Only one key for each range reaches the driver.
    Rows with equal keys follow one another in an undefined order.
    """
    cuts = sorted(set(df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    dealt = df.withColumn("_range", F.size(F.filter(
        F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>"), lambda c: c <= F.col(key))))
    heads = [tuple(r) for r in dealt.where(F.col(key).isNotNull())
             .groupBy("_range").agg(F.max(key)).orderBy("_range").collect()]
    above = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    target = F.lit(None).cast("int")
    for head, to in above.items():
        target = F.when(F.col(key) == head, to).otherwise(target)
    guests = df.where(F.col(key).isin(list(above))).withColumn("_range", target)
    order = Window.partitionBy("_range").orderBy("_guest", F.desc(key))
    return (dealt.withColumn("_guest", F.lit(False))
            .unionByName(guests.withColumn("_guest", F.lit(True)))
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(~F.col("_guest")).drop("_guest", "_range"))
