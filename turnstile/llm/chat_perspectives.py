"""Training examples from dialogues, one per participant.

Each participant's example shows the whole dialogue with that speaker as the
assistant and everyone else as a named user. Only what the assistant says is
trained on, so the example carries the character ranges of those turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.ranking import sequence_within_groups

START, END = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """Keep the template's own markers out of what people said."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", narrator: str = "system", turns_per_example: int = 64,
                 context_turns: int = 16) -> DataFrame:
    """(conv_id, speaker, part, n_turns, text, trained) for every part of a dialogue and everyone who speaks in it.

    A dialogue of more than `turns_per_example` turns continues in the next
    part, so that no row grows without bound and no turn is lost. Every later part
    first repeats the instructions that open the dialogue and the `context_turns`
    turns before it, as context that is not trained on; `n_turns` leaves these
    out. `trained` lists the start and end (exclusive) of the assistant's words in
    characters of `text`, together with the end marker that closes them.

    `narrator` turns are instructions: they keep their role in every example and
    are nobody's perspective, so a dialogue of such turns alone gives no row. A
    null speaker is the participant "unknown" and a null text is an empty turn. Line
    breaks in a name become spaces, as a name stands in the first line of a turn.
    Turns that repeat a turn number are all kept, ordered by speaker and text;
    turns without a dialogue id are left out. Other input columns are ignored.
    """
    said = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("name"),
        _plain(F.coalesce(F.col(text_col), F.lit(""))).alias("said"))
    ordered = sequence_within_groups(said, ["conv_id"], [F.col("turn"), F.col("name"), F.col("said")], "seq")
    # The last turns of a part are also dealt to the next one, which exists only if it has turns of its own.
    part = F.explode(F.expr(f"sequence(CAST(floor((seq - 1) / {turns_per_example}) AS INT), "
                            f"CAST(floor((seq - 1 + {context_turns}) / {turns_per_example}) AS INT))"))
    before = F.col("part") * turns_per_example
    parts = ordered.withColumn("part", part).groupBy("conv_id", "part") \
        .agg(F.sort_array(F.collect_list(F.struct("seq", "name", "said"))).alias("turns")) \
        .where(F.element_at("turns", -1)["seq"] > before)
    opening = F.array_position(F.transform("turns", lambda turn: turn["name"] != narrator), True)
    opened = parts.where("part = 0").select("conv_id", F.when(opening == 0, F.col("turns")).otherwise(
        F.slice("turns", F.lit(1), (opening - 1).cast("int"))).alias("opening"))
    own_turns = F.filter("turns", lambda turn: (turn["seq"] > before) & (turn["name"] != narrator))
    examples = parts.withColumn("speaker", F.explode(F.array_distinct(F.transform(own_turns, lambda turn: turn["name"]))))

    def add(done: Column, turn: Column) -> Column:
        own = turn["name"] == F.col("speaker")
        head = F.concat(F.lit(START), F.when(own, F.lit("assistant")).when(turn["name"] == narrator, F.lit("system"))
                        .otherwise(F.concat(F.lit("user name="), _plain(F.regexp_replace(turn["name"], r"\R+", " ")))), F.lit("\n"))
        start = F.char_length(done["text"]) + F.char_length(head)
        span = F.struct(start.alias("start"), (start + F.char_length(turn["said"]) + len(END) - 1).alias("end"))
        return F.struct(F.concat(done["text"], head, turn["said"], F.lit(END)).alias("text"),
                        F.when(own & (turn["seq"] > before), F.concat(done["trained"], F.array(span))).otherwise(done["trained"]).alias("trained"))

    nothing = F.struct(F.lit("").alias("text"), F.expr("CAST(array() AS array<struct<start: int, end: int>>)").alias("trained"))
    missing = F.filter("opening", lambda turn: turn["seq"] < F.col("turns")[0]["seq"])
    return examples.join(opened, "conv_id") \
        .withColumn("example", F.aggregate(F.concat(missing, "turns"), nothing, add)) \
        .select("conv_id", "speaker", "part", F.size(F.filter("turns", lambda turn: turn["seq"] > before)).alias("n_turns"), "example.text", "example.trained")


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered once for each of its participants."""
    return perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
