"""Current-row selection across repeated and re-landed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Recency order of landed lines: latest landing, then greatest file name, then line.
LANDING_ORDER = ("landed_at", "file_name", "line_no")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = LANDING_ORDER,
                   drop_null_keys: bool = True) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` (descending on every column).

    Implemented as a ranking window with limit 1, which Spark plans with a
    partial per-partition limit before the shuffle, so repeated copies of a
    key are discarded map-side.
    """
    if drop_null_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
