"""Chat formatting: one training example for every participant of a dialogue.

A dialogue with several speakers holds as many examples as speakers. In each of them one
speaker is the assistant, whose words are learnt, and the others are users named
by who they are. System turns stay what they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opencatalog.tables import load

SYSTEM = "system"
NOBODY = "unknown"
TURNS_PER_PART = 64


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render each conversation once for every speaker in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Returns one row for
    each conversation, perspective and part: ``conv_id``, ``perspective`` (the speaker who is the
    assistant), ``part``, ``n_turns``, ``text`` and ``learn``, the spans (start, end), in code points of
    ``text``, that the loss covers: the words of the assistant and the mark that ends each turn.

    A long conversation comes in parts of consecutive turns, so no row or task holds
    more than a bounded number of them. Turns follow ``turn``, then their text; a NULL turn comes first.
    A NULL speaker is called 'unknown', and a NULL text is an empty turn. Exactly repeated
    rows count once. A conversation of system turns alone, like an empty table, gives no rows.
    Marks of the format inside a text are broken up, and names are percent-encoded, so nobody can speak for another.
    """
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(NOBODY)).alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("said")).distinct()
    section = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-1))
    # Turn numbers bound a part unless many rows share one; those are cut by their order.
    in_order = Window.partitionBy("conv_id", "section").orderBy("turn", "speaker", "said")
    turns = (turns.withColumn("section", section)
             .withColumn("place", F.row_number().over(in_order) - 1)
             .withColumn("chunk", F.floor(F.col("place") / turns_per_part)))
    speakers = (turns.filter(F.col("speaker") != SYSTEM)
                .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective")).distinct())
    views = turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))

    own = F.col("speaker") == F.col("perspective")
    name = F.url_encode("speaker")  # different speakers keep different names, whatever their characters
    head = F.when(own, "<|assistant|>\n").when(F.col("speaker") == SYSTEM, "<|system|>\n").otherwise(
        F.concat(F.lit("<|user name="), name, F.lit("|>\n")))
    views = views.withColumns({"own": own, "head": head, "said": F.concat("said", F.lit("<|end|>"))})
    part = ["conv_id", "perspective", "section", "chunk"]
    piece = F.concat("head", "said", F.lit("\n"))
    before = Window.partitionBy(*part).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length(piece)).over(before), F.lit(0)) + F.char_length("head")
    pieces = views.select(*part, F.struct(
        "place", piece.alias("piece"), "own", start.cast("int").alias("start"),
        (start + F.char_length("said")).cast("int").alias("end")).alias("p"))
    rendered = pieces.groupBy(*part).agg(F.array_sort(F.collect_list("p")).alias("p"))
    numbered = Window.partitionBy("conv_id", "perspective").orderBy("section", "chunk")
    return rendered.select(
        "conv_id", "perspective", (F.row_number().over(numbered) - 1).alias("part"),
        F.size("p").alias("n_turns"), F.array_join("p.piece", "").alias("text"),
        F.transform(F.filter("p", lambda x: x["own"]),
                    lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias("learn"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training example of each of its speakers."""
    return rotate_perspectives(load(spark, data_dir, "conversations"))
