"""Exact medians for groups of any size.

Equal values are counted before anything is put in order, so a group is as large as the number of its
different values, however many rows it has; the medians then follow from running totals of the counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], values: Mapping[str, Column], count: str = "rows") -> DataFrame:
    """For each combination of ``keys`` (null is a key of its own): its rows and the median of each value.

    ``values`` names the medians. Null and NaN are left out; with an even number of values the median is
    the mean of the middle two, with none it is null.
    """
    present = [F.struct(F.lit(name).alias("of"), F.nanvl(c.cast("double"), F.lit(None)).alias("value")) for name, c in values.items()]
    each_row = F.struct(F.lit(None).cast("string").alias("of"), F.lit(None).cast("double").alias("value"))
    one = df.select(*keys, F.explode(F.array(each_row, *present)).alias("v")).select(*keys, "v.*")
    counted = one.where("of is null or value is not null").groupBy(*keys, "of", "value").agg(F.count(F.lit(1)).alias("n"))

    group = Window.partitionBy(*keys, "of")
    upto = F.sum("n").over(group.orderBy("value"))
    placed = counted.select(*keys, "of", "value", "n", upto.alias("upto"), F.sum("n").over(group).alias("all"))

    def median(name: str) -> Column:
        mine = F.col("of") == name
        lower = F.min(F.when(mine & (2 * F.col("upto") >= F.col("all")), F.col("value")))
        upper = F.min(F.when(mine & (2 * F.col("upto") > F.col("all")), F.col("value")))
        return (lower + upper) / 2

    rows = F.sum(F.when(F.col("of").isNull(), F.col("n")))
    return placed.groupBy(*keys).agg(rows.alias(count), *[median(name).alias(name) for name in values])
