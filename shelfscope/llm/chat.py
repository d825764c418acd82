"""Training dialogues from every speaker's point of view.

A conversation among several speakers gives one dialogue per speaker: that
speaker is the assistant, the others are users called by their names, and
only the assistant's words are trained on.  Instructions of the system go to
all.  Long conversations are cut into segments of a bounded number of turns;
each later segment starts with the instructions given before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ranking import distributed_row_number
from shelfscope.storage import materialize

SEGMENT_TURNS = 256
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """Text in which nothing can be taken for a marker."""
    return F.regexp_replace(text, r"<\|", "< |")


def rotate_perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Rows (conv_id, speaker, segment, text, trained) for every speaker of every conversation.

    ``turns`` has conv_id, turn, role (the speaker) and text.  ``trained``
    lists the spans of ``text`` to learn, as (start, end) in characters from
    0: the assistant's words with their end marker.  Turns follow their
    number, then role and text; a null turn comes first, a null role is the
    speaker "unknown", a null text is empty, repeated turns stay.  A
    conversation with the system alone gives no rows, and neither do turns
    without a conv_id, which belong to no conversation.

    A segment has ``segment_turns`` turns of its own.  Before them stand the
    system's turns of all earlier segments, untrained, each text once, where
    it was last given.
    """
    clean = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    placed = materialize(distributed_row_number(clean, ["conv_id"], [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "position"))
    segments = placed.groupBy("conv_id", F.floor((F.col("position") - 1) / segment_turns).alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("turns")
    )
    system = placed.where("role = 'system'").groupBy("conv_id", F.floor((F.col("position") - 1) / segment_turns).alias("given"), "role", "text")
    system = system.agg(F.max("position").alias("position"))
    earlier = (
        segments.select("conv_id", "segment").join(system, "conv_id").where("given < segment")
        .groupBy("conv_id", "segment", "role", "text").agg(F.max("position").alias("position"))
        .groupBy("conv_id", "segment").agg(F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("earlier"))
    )
    segments = segments.join(earlier, ["conv_id", "segment"], "left").select(
        "conv_id", "segment", F.when(F.col("earlier").isNull(), F.col("turns")).otherwise(F.concat("earlier", "turns")).alias("turns")
    )
    speakers = placed.where("role != 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()

    def step(state: Column, turn: Column) -> Column:
        mine = turn["role"] == F.col("speaker")
        name = F.when(mine, "assistant").when(turn["role"] == "system", "system").otherwise(F.concat(F.lit("user name="), _plain(turn["role"])))
        head = F.concat(F.lit(OPEN), name, F.lit("\n"))
        body = F.concat(_plain(turn["text"]), F.lit(CLOSE))
        start = state["at"] + F.length(head)
        end = start + F.length(body)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"), F.concat(state["parts"], F.array(F.concat(head, body))).alias("parts"),
            F.when(mine, F.concat(state["trained"], span)).otherwise(state["trained"]).alias("trained"),
        )

    start = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"), F.array().cast("array<struct<start:int,end:int>>").alias("trained")
    )
    rendered = segments.join(speakers, "conv_id").withColumn("state", F.aggregate("turns", start, step))
    return rendered.select("conv_id", "speaker", "segment", F.array_join("state.parts", "").alias("text"), F.col("state.trained").alias("trained"))
