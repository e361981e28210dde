"""Mix sources to target weights by exact word budgets.

Every document gets a pseudo-random key. Within its source, documents are taken
in key order until the source's budget is spent; a budget above the source's own
size repeats the whole source first (one epoch each time). The order is never
materialised: word counts are summed per key range, a prefix sum over the ranges
finds the range holding the cut, and only that range is sorted. A source with a
third of all documents therefore costs no task more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.llm.common import SPACE_PATTERN, staged, word_count

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
KEY_RANGES = 4096
SEED = 20240607


def measure(docs: DataFrame) -> DataFrame:
    """Add ``mix_size`` (words; 0 for a null text) and ``mix_key`` (pseudo-random, from id and text)."""
    return docs.withColumns(
        {"mix_size": word_count(F.col("text")), "mix_key": F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("text"))}
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, max_epochs=MAX_EPOCHS) -> DataFrame:
    """Budget per source, from a table of (source, source_size).

    Sources in code-point order (null last) take the weights in turn. A source
    whose share exceeds ``max_epochs`` times its size stops there and the excess
    is shared among the others by weight. With sources ordered by cap per weight,
    that level is the largest of (total - caps before) / (weights from here on).
    """
    everyone = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("turn"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("turn", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("total", F.sum("source_size").over(everyone) * float(total_share))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everyone)))
        .select("source", "source_size", "target")
    )


def mixing_plan(measured: DataFrame, **shares) -> DataFrame:
    """One row per source: its size, target, whole epochs, and where the last epoch is cut.

    ``measured`` holds source, mix_key and mix_size and is read twice, so stage it
    first. Documents with keys below ``cut_key`` are in the last epoch; those with
    that key share ``cut_words`` (repeated rows have equal keys and equal parts).
    """
    # The top bits of the key pick its range; keys are uniform, so ranges are even.
    shift = 64 - KEY_RANGES.bit_length() + 1
    ranged = measured.withColumn("key_range", F.shiftright("mix_key", shift))
    ranges = ranged.groupBy("source", "key_range").agg(F.sum("mix_size").alias("words"))
    ranges = staged(ranges, "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **shares)
    budget = F.floor("target").cast("long")
    targets = (
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "s")
    )
    running = Window.partitionBy("source").orderBy("key_range")
    edge = (
        ranges.withColumn("through", F.sum("words").over(running))
        .join(targets, F.col("source").eqNullSafe(F.col("s")))
        .filter((F.col("through") > F.col("rest")) & (F.col("through") - F.col("words") <= F.col("rest")))
        .select("source", "key_range", (F.col("rest") - F.col("through") + F.col("words")).alias("left"))
    )
    e, r = staged(edge, "mix-edges").alias("e"), ranged.alias("r")
    same = F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.key_range") == F.col("e.key_range"))
    by_key = r.join(e, same).groupBy("r.source", "r.mix_key", "e.left").agg(F.sum("r.mix_size").alias("words"), F.count("*").alias("ties"))
    order = Window.partitionBy("source").orderBy("mix_key")
    cut = (
        by_key.withColumn("through", F.sum("words").over(order))
        .filter((F.col("through") > F.col("left")) & (F.col("through") - F.col("words") <= F.col("left")))
        .select(F.col("source").alias("c"), F.col("mix_key").alias("cut_key"),
                F.floor((F.col("left") - F.col("through") + F.col("words")) / F.col("ties")).cast("long").alias("cut_words"))
    )
    plan = targets.join(cut, F.col("s").eqNullSafe(F.col("c")), "left")
    return plan.select("s", "source_size", "target", "epochs", "cut_key", "cut_words")


def take(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    The plan has one row per source. Staging it lets Spark broadcast it when its
    measured size allows, and shuffle otherwise.
    """
    last = F.when(F.col("mix_key") < F.col("cut_key"), F.col("mix_size")).when(
        F.col("mix_key") == F.col("cut_key"), F.least("mix_size", "cut_words")).otherwise(0)
    return (
        measured.join(staged(plan, "mix-plan"), F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("taken", F.col("epochs") * F.col("mix_size") + last)
        .drop("s", "epochs", "cut_key", "cut_words")
    )


def mix_report(docs: DataFrame, **shares) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken.

    Null and empty texts have size 0 and take nothing; an empty table gives no
    rows; repeated rows share alike.
    """
    measured = staged(measure(docs.select("doc_id", "text", "source")).drop("text"), "mix-sizes")
    return take(measured, mixing_plan(measured, **shares)).select(
        "doc_id", F.col("mix_size").alias("size"), "source_size", "target", "taken")


def mix_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: one row per epoch of a document.

    A document at the cut contributes its first words only. Columns other than
    doc_id, text and source pass through; names used inside are prefixed.
    """
    columns = docs.columns
    rest = F.struct(*[F.col(c) for c in columns]).alias("mix_row")
    narrow = docs.select("doc_id", "text", "source", rest)
    plan = mixing_plan(staged(measure(narrow).select("source", "mix_key", "mix_size"), "mix-sizes"), **shares)
    taken = take(measure(narrow), plan).filter(F.col("taken") > 0)
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("mix_size")))).alias("copy")
    rows = taken.select("*", copy).withColumn("words", F.col("taken") - F.col("copy") * F.col("mix_size"))
    # Splitting into one part more than wanted leaves the unwanted tail as the last part.
    trimmed = F.regexp_replace("text", f"^{SPACE_PATTERN}", "")
    tail = F.element_at(F.split(trimmed, SPACE_PATTERN, (F.col("words") + 1).cast("int")), -1)
    head = F.substring(trimmed, F.lit(1), F.length(trimmed) - F.length(tail))
    text = F.when(F.col("words") < F.col("mix_size"), head).otherwise(F.col("text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("mix_row")[c].alias(c) for c in columns])
