"""Pairs of items that occur together in many baskets, such as dishes on menus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import materialize


def pairs_together(rows: DataFrame, basket: str, item: str, least: int = 5, block: int = 500) -> DataFrame:
    """``(a, b, shared)``: items ``a < b`` that share at least ``least`` baskets, and how many they share.

    Items in fewer baskets drop out first. Two items that share ``least`` baskets share at least one
    outside any ``least - 1`` of them, so no pair is listed for the largest ones: what they add is
    counted from a bit per item. Other large baskets are dealt to tasks as pairs of blocks of about
    ``block`` items. Rows with a null basket or item are ignored; repeats count once."""
    links = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    links = materialize(links.join(links.groupBy("item").count().filter(F.col("count") >= least), "item", "left_semi"), "basket-items")
    sizes = links.groupBy("basket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    largest = [r.basket for r in sizes.orderBy(F.desc("n"), "basket").limit(least - 1).collect()]

    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = links.join(sizes.filter(~F.col("basket").isin(largest)), "basket").select(
        "basket", "item", F.pmod(F.xxhash64("item"), blocks).cast("int").alias("mine"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    left = dealt.select("basket", F.col("mine").alias("i"), F.col("other").alias("j"), F.col("item").alias("a"))
    right = dealt.select("basket", F.col("other").alias("i"), F.col("mine").alias("j"), F.col("item").alias("b"))
    shared = left.join(right, ["basket", "i", "j"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))

    bit = reduce(lambda c, x: c.when(F.col("basket") == x[1], 1 << x[0]), enumerate(largest), F.when(F.lit(False), 0))
    bits = links.filter(F.col("basket").isin(largest)).groupBy("item").agg(F.sum(bit).alias("bits"))
    for side in ("a", "b"):
        shared = shared.join(bits.select(F.col("item").alias(side), F.col("bits").alias(f"{side}_bits")), side, "left")
    both = F.bit_count(F.coalesce("a_bits", F.lit(0)).bitwiseAND(F.coalesce("b_bits", F.lit(0))))
    return shared.select("a", "b", (F.col("shared") + both).alias("shared")).filter(F.col("shared") >= least)
