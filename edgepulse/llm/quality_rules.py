"""Quality rules whose thresholds adapt to each language and source.

Fixed cut-offs suit one corpus and ruin the next. Here every measure of a
document (word length, symbols, repeated lines, repeated phrases) is compared
with the documents of its own language and source. Their distribution is held in
a quantile sketch: counts of logarithmic buckets, which merge by adding up, give
the same answer in any order, and bound the relative error of a quantile. All of
it runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgepulse.llm.common import SPACE_PATTERN, staged

SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The language of a group counts like this many more documents of it, and so does the corpus for a language.
BORROWED = 50
# Documents further than this many interquartile ranges above the third quartile are outliers.
FENCE = 3.0
# Buckets grow by 5 %; values below the offset count as nearly zero.
GROWTH = 1.05
OFFSET = 0.001
# Measure: (expression over the statistics, least interquartile range assumed).
MEASURES = {
    "word_length": ("word_chars / nullif(n_words, 0)", 0.5),
    "symbol_share": ("n_symbols / nullif(word_chars, 0)", 0.005),
    "dup_line_share": ("n_dup_lines / nullif(n_lines, 0)", 0.05),
    "repeat_share": ("n_repeat_words / nullif(n_words, 0)", 0.05),
}


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times inside higher-order functions."""
    return F.transform(F.array(value), body)[0]


def _covered_words(hashes: Column) -> Column:
    """Words inside 3-word windows that occur twice or more, from the windows' hashes."""

    def covered(windows: Column) -> Column:
        def repeated(window: Column, i: Column) -> Column:
            same = lambda other: F.coalesce(F.get(windows, other)["h"] == window["h"], F.lit(False))
            return same(i - 1) | same(i + 1)

        starts = F.sort_array(F.transform(F.filter(windows, repeated), lambda w: w["i"]))
        zero = F.struct(F.lit(0).cast("int").alias("words"), F.lit(0).cast("int").alias("end"))
        step = lambda acc, p: F.struct(
            (acc["words"] + p + 3 - F.greatest(acc["end"], p)).alias("words"), (p + 3).alias("end"))
        return F.aggregate(starts, zero, step, lambda acc: acc["words"])

    pairs = lambda hs: F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    unique = lambda hs: F.size(F.array_distinct(hs)) == F.size(hs)
    return _let(hashes, lambda hs: F.when(unique(hs), F.lit(0)).otherwise(_let(pairs(hs), covered)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every document's whole text.

    Null and empty texts count zero everywhere. Windows are compared by 64-bit
    hashes within one document.
    """
    trimmed = F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))
    hashes = lambda ws: F.when(F.size(ws) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(2), F.size(ws) - 1), lambda i: F.xxhash64(F.get(ws, i - 2), F.get(ws, i - 1), F.get(ws, i))))
    word_facts = _let(words, lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.concat_ws("", ws)).cast("long").alias("word_chars"),
        _covered_words(hashes(ws)).cast("long").alias("n_repeat_words")))
    lines = F.filter(F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    line_facts = _let(lines, lambda ls: F.struct(
        F.size(ls).cast("long").alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[^#*$%&|<>]+", ""))
    return docs.select("doc_id", "lang", "source", word_facts.alias("w"), line_facts.alias("l"),
                       symbols.cast("long").alias("n_symbols")).select(
        "doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words")


def sketch(stats: DataFrame) -> DataFrame:
    """Bucket counts of every measure by language and source."""
    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.expr(value).alias("value")) for name, (value, _) in MEASURES.items()])).alias("m")
    bucket = F.round(F.log(F.coalesce(F.col("m.value"), F.lit(0.0)) + OFFSET) / F.log(F.lit(GROWTH))).cast("int")
    return stats.select("lang", "source", values).groupBy("lang", "source", F.col("m.measure").alias("measure"), bucket.alias("bucket")).count()


def _topped_up(own: DataFrame, wider: DataFrame, shared: list[str]) -> DataFrame:
    """Add the distribution of the wider group to every group of a sketch, as ``BORROWED`` more documents.

    ``shared`` names the columns that assign a group to its wider group.
    """
    keys = [c for c in ("lang", "source") if c in own.columns]
    # Summed in the order of the buckets, so that fractions round the same way every time.
    whole = Window.partitionBy(*shared, "measure").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lent = wider.select(*[F.col(c).alias(f"wider_{c}") for c in shared], "measure", "bucket",
                        (BORROWED * F.col("count") / F.sum("count").over(whole)).alias("count"))
    groups = own.select(*keys).distinct()
    match = F.lit(True)
    for c in shared:
        match = match & F.col(c).eqNullSafe(F.col(f"wider_{c}"))
    lent = groups.join(lent, match) if shared else groups.crossJoin(F.broadcast(lent))
    columns = [*keys, "measure", "bucket"]
    both = own.select(*columns, F.col("count").cast("double")).union(lent.select(*columns, "count"))
    return both.groupBy(*columns).agg(F.sum("count").alias("count"))


def fences(sketches: DataFrame, fence: float = FENCE) -> DataFrame:
    """Upper limit of each measure by language and source of a sketch."""
    group = ["lang", "source", "measure"]
    run = Window.partitionBy(*group).orderBy("bucket")
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    value = F.pow(F.lit(GROWTH), F.col("bucket")) - OFFSET
    quartile = lambda q: F.min(F.when(F.col("through") >= q * F.col("n"), value))
    least = F.create_map(*[F.lit(x) for name, (_, spread) in MEASURES.items() for x in (name, spread)])
    return (
        sketches.withColumn("through", F.sum("count").over(run)).withColumn("n", F.sum("count").over(whole))
        .groupBy(*group).agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
        .withColumn("limit", F.col("q3") + fence * F.greatest(F.col("q3") - F.col("q1"), least[F.col("measure")]))
        .groupBy("lang", "source").pivot("measure", list(MEASURES)).agg(F.first("limit"))
    )


def adaptive_limits(stats: DataFrame) -> DataFrame:
    """Limits for every language and source, from its own sketch topped up with its language's and the corpus's."""
    fine = staged(sketch(stats), "quality-sketches")
    language = fine.groupBy("lang", "measure", "bucket").agg(F.sum("count").alias("count"))
    corpus = fine.groupBy("measure", "bucket").agg(F.sum("count").alias("count"))
    # How long words are depends on the language, so other languages say nothing about it.
    language = _topped_up(language, corpus.filter("measure != 'word_length'"), [])
    limits = fences(_topped_up(fine, staged(language, "quality-languages"), ["lang"]))
    return limits.select(F.col("lang").alias("g"), F.col("source").alias("s"), F.struct(*MEASURES).alias("limits"))


def judge(docs: DataFrame) -> DataFrame:
    """Every document's statistics, whether it fails the base rules, and whether it is kept.

    Base rules: fewer than 50 words, or over half of the words in repeated
    phrases. The others are kept unless a measure exceeds its group's limit. Null
    languages and sources form groups of their own; an empty table gives no rows.
    """
    n, r = F.col("n_words"), F.col("n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * r > MAX_REPEAT_PERCENT * n)
    stats = staged(text_statistics(docs).withColumn("base_failed", failed), "quality-statistics")
    limits = staged(adaptive_limits(stats.filter(~F.col("base_failed"))), "quality-thresholds")
    within = F.lit(True)
    for name, (value, _) in MEASURES.items():
        within = within & F.coalesce(F.expr(value) <= F.col("limits")[name], F.lit(True))
    kept = F.when(F.col("base_failed"), False).otherwise(within)
    joined = stats.join(limits, F.col("lang").eqNullSafe(F.col("g")) & F.col("source").eqNullSafe(F.col("s")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
