"""Chat formatting with collapse of cumulative snapshots.

A service that logs a conversation after every turn leaves many logs that are
prefixes of a later one. Each turn is hashed with its number and role; the sums
of these hashes up to a turn identify the conversation's prefix there. A
conversation whose whole identity is some longer one's prefix is dropped by an
anti-join, equal ones are kept once, and only then are turns rendered.

Hash sums combine before they shuffle, the joins are on identities made unique
first, and running sums and texts are built in bounded parts of a conversation,
so neither a common opening nor one endless conversation lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.texts import read_table
from larder.session import materialize

IDENTITY = ["low", "high", "n_turns"]


def maximal_conversations(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """``(conv_id, n_turns, n_copies)`` of conversations that are no prefix of a longer
    one; of equal ones the least id is kept and ``n_copies`` counts them.

    ``turns`` has ``conv_id, turn, role, text``. Rows without a conversation or turn are
    ignored. Turns repeated word for word count once; different rows with
    the same turn number belong to that turn together."""
    hashed = turns.select("conv_id", "turn", F.xxhash64("turn", "role", "text").alias("hash")).distinct()
    steps = materialize(
        hashed.groupBy("conv_id", "turn").agg(
            F.sum(F.col("hash").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
            F.sum(F.shiftrightunsigned("hash", 32)).alias("high"), F.count(F.lit(1)).alias("n_turns"))
        .withColumn("part", F.floor(F.col("turn") / part_turns)), "chat-turns")

    def running(order: str, *keys: str, own: bool) -> list[Column]:
        over = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
        return [F.coalesce(F.sum(c).over(over), F.lit(0)).alias(c) for c in IDENTITY]

    parts = steps.groupBy("conv_id", "part").agg(*[F.sum(c).alias(c) for c in IDENTITY])
    before = parts.select("conv_id", "part", F.struct(*running("part", "conv_id", own=False)).alias("before"))
    prefixes = steps.select("conv_id", "part", "turn", *running("turn", "conv_id", "part", own=True)).join(
        before, ["conv_id", "part"]).select(
        "conv_id", "turn", *[(F.col(c) + F.col("before")[c]).alias(c) for c in IDENTITY])
    whole = steps.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in IDENTITY], F.max("turn").alias("last"))
    inner = prefixes.join(whole.select("conv_id", "last"), "conv_id").filter("turn < last").select(*IDENTITY).distinct()
    unique = whole.groupBy(*IDENTITY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    return unique.join(inner, IDENTITY, "left_anti").select("conv_id", "n_turns", "n_copies")


def rendered_turn(start: str = "<|im_start|>", end: str = "<|im_end|>") -> Column:
    """One turn in chat markup. Markers that stand in the text itself are broken up by a blank after ``<``."""
    text = F.col("text")
    for marker in (start, end):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return F.concat(F.lit(start), F.col("role"), F.lit("\n"), text, F.lit(f"{end}\n"))


def format_chats(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """``(conv_id, part, n_turns, n_copies, text)``: the maximal conversations, rendered.

    Turn numbers 0 to ``part_turns - 1`` are part 0, and so on, so most conversations
    have one part; the texts of a conversation's parts join up to the whole. Null texts
    are empty, a null role is the user's, and an empty table gives an empty result."""
    # Turns that render alike are alike from here on.
    turns = turns.dropna(subset=["conv_id", "turn"]).select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("user")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kept = maximal_conversations(turns, part_turns)
    pieces = turns.distinct().select(
        "conv_id", F.floor(F.col("turn") / part_turns).alias("part"),
        F.struct("turn", "role", rendered_turn().alias("text")).alias("piece"))
    texts = pieces.join(kept, "conv_id").groupBy("conv_id", "part").agg(
        F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"),
        F.array_sort(F.collect_list("piece")).alias("pieces"))
    return texts.select("conv_id", "part", "n_turns", "n_copies", F.array_join("pieces.text", "").alias("text"))


def chat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations as training texts, without those that a longer one continues."""
    return format_chats(read_table(spark, data_dir, "conversations", "conv_id", "turn", "role", "text"))
