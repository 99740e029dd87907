"""Multi-party dialogues from each speaker's point of view.

For every participant of a conversation the whole dialogue is rendered once,
with that speaker as the assistant and all others as users under their names,
so that a model can learn to play any of them. Masks mark the assistant's words,
the only ones to be learned.

A long conversation is rendered in consecutive parts of ``PART`` turns (or as many as
asked for), each a row, so that no task ever holds a whole one. System messages belong to nobody
and open every point of view: each part begins with those of the parts before it,
which do not count as its turns. A null speaker is called ``unknown``, a null text
is empty, exact copies of a numbered turn count once, and turns of one number (or none)
are ordered by speaker and text, those without number first. Rows without a
conversation form one of their own, whose system messages stay in their places, as
they tell nothing about the other rows. Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.operators.panel import global_rank

#: Turns that share a row.
PART = 256
SYSTEM, UNNAMED = "system", "unknown"
#: Marks around each message.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _head(role: Column, speaker: Column) -> Column:
    named = F.when(role == "user", F.concat(F.lit("user name="), speaker)).otherwise(role)
    return F.concat(F.lit(OPEN), named, F.lit("\n"))


def _in_parts(said: DataFrame, size: int | None) -> DataFrame:
    """Different turns with their ``part``, and the system messages again in each later
    part; ``own`` tells the turns from these. Only conversations that may need several
    parts are ranked, by all tasks together."""
    whole = lambda turns: turns.distinct().select("*", F.lit(0).cast("bigint").alias("part"), F.lit(True).alias("own"))
    if size is None:
        return whole(said)
    same = F.col("conv_id").eqNullSafe(F.col("_conv"))
    long = said.groupBy(F.col("conv_id").alias("_conv")).agg(F.count("*").alias("_turns")).where(F.col("_turns") > size)
    short = whole(said.join(long, same, "left_anti"))
    order = [F.col(c) for c in said.columns]
    ranked = global_rank(said.join(long, same, "left_semi").distinct(), order, "_rank", "bigint")
    spans = ranked.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_rank").alias("_first"), F.max("_rank").alias("_last"))
    part = lambda rank: F.floor((F.col(rank) - F.col("_first")) / size)
    placed = ranked.join(spans, same).select(*said.columns, part("_rank").alias("part"), part("_last").alias("_end"))
    opening = placed.where((F.col("speaker") == SYSTEM) & F.col("conv_id").isNotNull() & (F.col("part") < F.col("_end")))
    again = opening.select(*said.columns, F.explode(F.sequence(F.col("part") + 1, F.col("_end"))).alias("part"), F.lit(False).alias("own"))
    return short.union(placed.select(*said.columns, "part", F.lit(True).alias("own"))).union(again)


def rotate_perspectives(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", part: int | None = PART) -> DataFrame:
    """One row for each conversation, participant and part: ``conv_id, participant, part,
    n_turns, rendered, masks``. Masks are the places in ``rendered`` (first and past-last
    character, from 0) of what the participant says, each with its closing mark. ``part`` is the
    number of turns in a part; with None every conversation stays whole, however long."""
    # A mark inside a text would end the message early, so its first sign is set apart.
    plain = F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    named = F.regexp_replace(F.coalesce(F.col(speaker).cast("string"), F.lit(UNNAMED)), r"[\s<>|]+", "_")
    number = F.coalesce(F.col(turn).cast("double"), F.lit(float("-inf")))
    said = turns.select(F.col(conv).alias("conv_id"), number.alias("turn"), named.alias("speaker"), plain.alias("text"))
    # Copies of a numbered turn are one; turns without a number may say the same again.
    said = said.withColumn("again", F.when(number == float("-inf"), F.monotonically_increasing_id()).otherwise(-1))
    cast = said.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("participant")).distinct()
    messages = F.array_sort(F.collect_list(F.struct("own", "turn", "speaker", "text")))
    parts = _in_parts(said, part).groupBy("conv_id", "part").agg(messages.alias("messages"), F.count_if("own").cast("int").alias("n_turns"))
    seen = parts.join(cast, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

    def add(done: Column, message: Column) -> Column:
        own = message["speaker"] == F.col("participant")
        role = F.when(own, "assistant").when(message["speaker"] == SYSTEM, SYSTEM).otherwise("user")
        head, body = _head(role, message["speaker"]), F.concat(message["text"], F.lit(CLOSE))
        start = done["size"] + F.length(head)
        mask = F.array(F.struct(start.alias("start"), (start + F.length(body)).alias("end")))
        return F.struct(
            F.concat(done["pieces"], F.array(head, body)).alias("pieces"),
            (start + F.length(body)).alias("size"),
            F.when(own, F.concat(done["masks"], mask)).otherwise(done["masks"]).alias("masks"),
        )

    start = F.struct(
        F.array().cast("array<string>").alias("pieces"), F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("masks")
    )
    done = seen.withColumn("_done", F.aggregate("messages", start, add))
    return done.select("conv_id", "participant", "part", "n_turns", F.array_join("_done.pieces", "").alias("rendered"), F.col("_done.masks").alias("masks"))
