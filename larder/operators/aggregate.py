"""Keyed aggregation: counts, flagged counts, sums across datasets, and exact
and approximate order statistics.

All aggregates here combine partially before the shuffle, so a key holding a
large share of the rows costs one small partial state per map task rather
than one large task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str | Column, name: str = "count") -> DataFrame:
    """Rows per value of ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def flagged_count(df: DataFrame, flag: str, key: Column, key_name: str, count_name: str) -> DataFrame:
    """Rows whose ``flag`` is true, counted per ``key``. A key without flagged
    rows is absent (not zero); a null flag counts as not flagged."""
    return (
        df.filter(F.col(flag) == F.lit(True))
        .groupBy(key.alias(key_name))
        .agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    )


def sum_across(dfs: Sequence[DataFrame], key: str, value: str, count_name: str = "n",
               sum_name: str = "total") -> DataFrame:
    """Union the ``(key, value)`` rows of several inputs (repeats kept) and
    count and total them per key."""
    union = reduce(DataFrame.unionByName, [d.select(key, value) for d in dfs])
    return union.groupBy(key).agg(F.count(value).alias(count_name), F.sum(value).alias(sum_name))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per key in bounded memory (Greenwald-Khanna
    sketches merged across partitions); the rank error is at most
    ``count / accuracy``."""
    q = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(value).alias("_n"), q.alias("_q"))
    return out.select(*keys, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
