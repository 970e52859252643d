"""Dialogues rendered as training text from the view of every participant.

For each participant the dialogue is written out once with that speaker as the
assistant and all others as named users.  Only the assistant's own words are to
be learnt, so every text comes with the spans that hold them.  All of it is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvtables.operators.ordering import number_rows
from pvtables.session import save_table

SYSTEM = "system"
UNNAMED = "unknown"
END = "<|end|>\n"
# Rows of ids and names that are broadcast, some 10 MB.
BROADCAST_ROWS = 200_000


def rotate_perspectives(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    turns_per_sample: int = 512,
) -> DataFrame:
    """One training text for every participant of every dialogue.

    Returns the conversation column, ``part``, ``perspective`` (the speaker
    shown as assistant), ``text``, ``trained``, an array of (start, end) spans in
    code points that cover the assistant's words with their end marks, and
    ``n_messages``.  Messages come in order of turn, then speaker, then text.

    System messages are instructions, not participants; dialogues of nothing
    else give no rows.  A long dialogue is cut into parts of
    ``turns_per_sample`` messages, so that no task gathers more than twice as
    many, whatever the turn numbers are.  Each part is written for everyone who
    speaks anywhere in the dialogue, and begins with the system messages of
    the parts before it.  Where a dialogue has more than ``turns_per_sample``
    system messages, as unrelated messages without a conversation id may have,
    they stand in their own places only.

    A missing speaker is called ``unknown``, a null text is empty, a null turn
    comes first, messages without a conversation id form one dialogue, and
    repeated rows are repeated messages.  Markers inside a message or name are
    broken up, so they can't end it.  An empty table gives an empty result, and
    other columns are ignored.
    """
    rows = messages.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        _plain(F.coalesce(F.col(speaker_col), F.lit(UNNAMED))).alias("speaker"),
        _plain(F.coalesce(F.col(text_col), F.lit(""))).alias("text"),
        # Tells repeated messages apart, so that they can be dealt to several tasks.
        F.monotonically_increasing_id().alias("copy"),
    )
    order = [F.col(name) for name in ("conversation", "turn", "speaker", "text", "copy")]
    numbered = number_rows(rows, order, "number").select("conversation", "number", "speaker", "text")
    long, speakers = _long_dialogues(numbered, turns_per_sample)
    same_dialogue = F.col("conversation").eqNullSafe(F.col("long_conversation"))
    part = F.coalesce(F.floor((F.col("number") - F.col("first")) / turns_per_sample), F.lit(0)).cast("long")
    repeated = (F.col("speaker") == SYSTEM) & (F.col("n_system") <= turns_per_sample)
    parts = numbered.join(long, same_dialogue, "left").select(
        "conversation",
        F.explode(F.when(repeated, F.sequence(part, F.col("last_part"))).otherwise(F.array(part))).alias("part"),
        F.struct("number", "speaker", "text").alias("message"),
    )
    dialogues = parts.groupBy("conversation", "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    own_speakers = F.array_remove(F.array_distinct(F.transform("messages", lambda m: m["speaker"])), SYSTEM)
    # Short dialogues have no rows in the table of speakers; all of their speakers are at hand.
    own_view = F.when(F.col("long_speaker").isNull(), own_speakers).otherwise(F.array("long_speaker"))
    views = dialogues.join(speakers, same_dialogue, "left").select(
        "conversation", "part", "messages", F.explode(own_view).alias("perspective")
    )
    turns = F.transform("messages", lambda m: _turn(m, F.col("perspective")))
    views = views.select("conversation", "part", "perspective", turns.alias("turns"))
    return views.select(
        F.col("conversation").alias(conversation_col),
        "part",
        "perspective",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        _trained(F.col("turns")).alias("trained"),
        F.size("turns").alias("n_messages"),
    )


def _long_dialogues(numbered: DataFrame, turns_per_sample: int) -> tuple[DataFrame, DataFrame]:
    """Dialogues of more than one part: where they begin and their last part; and who speaks in them."""
    spark = numbered.sparkSession
    system = F.col("speaker") == SYSTEM
    counts = numbered.groupBy(F.col("conversation").alias("long_conversation"), F.col("speaker").alias("long_speaker")).agg(
        F.min("number").alias("first"), F.count(F.lit(1)).alias("n"), F.count_if(system).alias("n_system")
    )
    sizes = counts.groupBy("long_conversation").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.sum("n_system").alias("n_system"))
    last_part = F.floor((F.col("n") - 1) / turns_per_sample).cast("long")
    long = save_table(spark, sizes.where(F.col("n") > turns_per_sample).withColumn("last_part", last_part).drop("n"), "long_dialogues")
    in_long = F.col("long_conversation").eqNullSafe(F.col("name"))
    speakers = counts.where(F.col("long_speaker") != SYSTEM).select("long_conversation", "long_speaker")
    speakers = speakers.join(_small(long.select(F.col("long_conversation").alias("name"))), in_long, "left_semi")
    return _small(long), _small(save_table(spark, speakers, "long_dialogue_speakers"))


def _small(table: DataFrame) -> DataFrame:
    """Send a saved table to all tasks if it is short; a longer one is left to Spark, which splits hot dialogues."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _turn(message: Column, perspective: Column) -> Column:
    own = message["speaker"] == perspective
    head = (
        F.when(own, F.lit("<|assistant|>\n"))
        .when(message["speaker"] == SYSTEM, F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user|>"), message["speaker"], F.lit(":\n")))
    )
    return F.struct(head.alias("head"), F.concat(message["text"], F.lit(END)).alias("body"), own.alias("own"))


def _trained(turns: Column) -> Column:
    """Spans of the assistant's turns, from the running length of all turns."""
    spans = "array<struct<start:int,end:int>>"
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"])).alias("at"),
            F.when(
                t["own"],
                F.concat(
                    done["spans"],
                    F.array(
                        F.struct(
                            (done["at"] + F.length(t["head"])).alias("start"),
                            (done["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"),
                        )
                    ),
                ),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
