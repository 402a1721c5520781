"""Dialogues rendered once from the perspective of every participant.

For each speaker, their own messages become the assistant's, which a model is
trained on; all others speak as named users. One dialogue of three speakers thus
gives three training texts. System messages stay what they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Turns in one rendered text; longer dialogues go on in further parts.
PART_TURNS = 256
SYSTEM = "system"
NAMELESS = "unknown"
BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def _spans(message: Column, speaker: Column) -> Column:
    """Header, content and end of a message, each with whether it is trained on."""
    own = message["role"] == speaker
    header = (
        F.when(message["role"] == SYSTEM, F.lit(f"{BEGIN}{SYSTEM}\n"))
        .when(own, F.lit(f"{BEGIN}assistant\n"))
        .otherwise(F.concat(F.lit(f"{BEGIN}user name="), message["role"], F.lit("\n")))
    )
    return F.array(
        F.struct(header.alias("text"), F.lit(False).alias("trained")),
        # the end mark belongs to the answer: the model has to learn to stop
        F.struct(F.concat(message["text"], F.lit(END)).alias("text"), own.alias("trained")),
    )


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each conversation, speaker and part: conv_id, speaker, part, dialogue and mask.

    ``turns`` holds conv_id, turn, role and text. ``mask`` lists the stretches of ``dialogue`` in order, as
    their length in characters and whether they are trained on. Part n holds the turns from
    n * ``part_turns`` on, so a very long dialogue is never gathered whole; later parts repeat the
    conversation's first system message. A larger ``part_turns`` renders longer dialogues in one piece.
    Turns are ordered by number, then role and text; repeated rows are repeated. A null role is the speaker
    ``unknown``, other roles keep letters, digits, ``-`` and ``_``; a null text is empty; a null turn comes
    first; a null conv_id is one conversation. Marks of the format inside a text are broken up. A
    conversation of system messages alone has no speaker and gives no row.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit(NAMELESS)), r"[^\p{L}\p{N}_-]", "_")
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0))
    rows = turns.select("conv_id", part.alias("part"), F.struct("turn", role.alias("role"), text.alias("text")).alias("message"))
    system = F.col("message.role") == SYSTEM
    about = rows.groupBy(F.col("conv_id").alias("of")).agg(
        F.collect_set(F.when(~system, F.col("message.role"))).alias("speakers"),
        F.min(F.when(system, F.struct("part", "message"))).alias("opening"),
    )
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("message")).alias("messages"))
    told = parts.join(about, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("speaker", F.explode("speakers"))
    later = F.coalesce(F.col("opening.part") < F.col("part"), F.lit(False))
    told = told.withColumn("messages", F.when(later, F.concat(F.array("opening.message"), "messages")).otherwise(F.col("messages")))
    spans = F.flatten(F.transform("messages", lambda m: _spans(m, F.col("speaker"))))
    told = told.select("conv_id", "speaker", "part", spans.alias("spans"))
    return told.select(
        "conv_id", "speaker", "part",
        F.array_join(F.transform("spans", lambda s: s["text"]), "").alias("dialogue"),
        F.transform("spans", lambda s: F.struct(F.length(s["text"]).alias("chars"), s["trained"].alias("trained"))).alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its speakers."""
    return perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
