"""Training samples from dialogues, one for the point of view of each participant.

A dialogue is rendered once for every participant: that speaker's turns become
the assistant's, everybody else speaks as a named user, and the loss mask
covers exactly the assistant's words and end marks. Turns of a narrator
(system prompts) stay what they are in every rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclometrics.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"


def _neutral(text: Column) -> Column:
    """Text in which nothing reads as the format's own marks."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _turn(turn: Column, speaker: Column, narrator: str) -> Column:
    """Head and body of a rendered turn, and whether the body is to be learned."""
    mine = turn["role"] == speaker
    # A name stays on its line, whatever characters it holds.
    name = F.regexp_replace(_neutral(turn["role"]), r"\s+", "_")
    title = F.when(mine, "assistant").when(turn["role"] == narrator, "system").otherwise(F.concat(F.lit("user name="), name))
    body = F.concat(_neutral(turn["text"]), F.lit(END))
    return F.struct(F.concat(F.lit(START), title, F.lit("\n")).alias("head"), body.alias("body"), mine.alias("mine"))


def rotate_perspectives(turns: DataFrame, narrator: str = "system") -> DataFrame:
    """Render every dialogue of ``turns`` (conv_id, turn, role, text) for each of its participants.

    Returns one row for each conversation and participant: ``conv_id``,
    ``perspective``, ``text``, ``n_turns`` and ``trained``, the [start, end)
    code-point spans of the text to learn. A sample always holds the whole
    dialogue, so that no answer is learned without what it answers to.

    Turns with the same number are ordered by role, then text; repeated turns
    are kept. A null text is an empty turn, a null role is the participant
    ``unknown``, and turns without a number come first. A row without
    conversation id is a dialogue of its own. A dialogue in which only the
    narrator speaks has no participant and gives no sample. Other columns are
    ignored.
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    turns = turns.select(
        "conv_id",
        F.coalesce(alone, F.lit(-1)).alias("lone"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    dialogues = turns.groupBy("conv_id", "lone").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    speakers = F.array_remove(F.array_distinct("turns.role"), narrator)
    views = dialogues.select("conv_id", "turns", F.explode(speakers).alias("perspective"))
    rendered = views.withColumn("turns", F.transform("turns", lambda t: _turn(t, F.col("perspective"), narrator)))

    def length(of: Column) -> Column:
        return F.char_length(of).cast("long")

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + length(turn["head"])
        end = start + length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["mine"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    none = F.expr("named_struct('at', 0L, 'spans', cast(array() as array<struct<start:bigint,end:bigint>>))")
    return rendered.select(
        "conv_id",
        "perspective",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.size("turns").alias("n_turns"),
        F.aggregate("turns", none, step, lambda done: done["spans"]).alias("trained"),
    )


def conversation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of all stored conversations, from every participant's point of view."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
