"""Personal data in texts, and the words beside it that give it away.

Email, IP, card and phone numbers are found by pattern. Taking them out may not be enough:
a name or a project that stands beside an address in one text after another still tells whose
it is. How much a term reveals is measured on the corpus, as the pointwise mutual information
between the term and the protected value. The reader of a cleaned text knows that it held a
value of some kind, such as "an email address". A term that says more about the value than
that, and at least half of what the value itself would tell, is taken out too.

With document counts n out of N, a term t reveals a value v of kind k when
``log(P(v, t) / (P(v) P(t)))`` exceeds ``-log P(k)`` and reaches ``-log P(v) / 2``. That is
``n(v, t) n(k) > n(v) n(t)`` and ``n(v, t)^2 N >= n(v) n(t)^2``, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgepulse.llm.common import staged

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# Possessive quantifiers and the checks in front keep long runs of characters from being tried
# at every position. \G allows an address that starts where the one before it ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# A whole chain of digits, each at most one space or hyphen from the next, 14 to 19 of them.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE), strict=True))
# Texts without this character hold none of the kind.
MARKS = {"email": "@", "phone": "+"}

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

WORD = r"[\p{L}\p{N}]+"
# Characters on each side of a value in which words count as standing beside it.
CONTEXT = 100

SPANS = "array<struct<start:int,rank:int,stop:int,kind:string,value:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's check of a string of digits: every second one from the right counts double."""
    worth = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    numbers = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))
    return F.aggregate(F.transform(numbers, worth), F.lit(0), lambda a, x: a + x) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """What a match must meet besides its pattern."""
    if kind == "ip":
        return value.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z")
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def located(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Matches of ``pattern`` from left to right, with start and stop in characters.

    The lengths of the pieces between the matches say where the matches lie.
    """

    def spans(found: Column) -> Column:
        steps = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("value"))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

        def add(done: Column, step: Column) -> Column:
            start = done["at"] + F.length(step["gap"])
            stop = start + F.length(step["value"])
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), F.lit(kind).alias("kind"), step["value"].alias("value"))
            return F.struct(stop.alias("at"), F.array_append(done["spans"], span).alias("spans"))

        return F.when(F.size(found) > 0, F.aggregate(steps, begin, add, lambda done: done["spans"]))

    return F.coalesce(_bound(F.regexp_extract_all(text, pattern, F.lit(0)), spans), F.array().cast(SPANS))


def value_spans(text: Column) -> Column:
    """Email, IP, card and phone numbers in a text, by start, then in the order of ``KINDS``."""
    kinds = []
    for rank, kind in enumerate(KINDS):
        matches = F.filter(located(text, F.lit(PATTERNS[kind]), kind, rank), lambda x: _holds(kind, x["value"]))
        kinds.append(F.when(F.contains(text, F.lit(MARKS[kind])), matches).otherwise(F.array().cast(SPANS)) if kind in MARKS else matches)
    return F.sort_array(F.concat(*kinds))


def _words_beside(text: Column, span: Column) -> Column:
    """Lower-cased words wholly within ``CONTEXT`` characters of a span, but not touching it."""
    first = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.regexp_replace(F.substring(text, first + 1, span["start"] - first), rf"{WORD}\z", "")
    after = F.regexp_replace(F.substring(text, span["stop"] + 1, F.lit(CONTEXT)), rf"\A{WORD}", "")
    before = F.when(first > 0, F.regexp_replace(before, rf"\A{WORD}", "")).otherwise(before)
    after = F.when(span["stop"] + CONTEXT < F.length(text), F.regexp_replace(after, rf"{WORD}\z", "")).otherwise(after)
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", before, after)), F.lit(WORD), F.lit(0))


def revealing_terms(found: DataFrame, documents: DataFrame, total: int) -> DataFrame:
    """``digest`` and ``terms``: the words to take out of each text that holds values.

    ``found`` has ``digest``, ``text`` and ``spans`` of the documents with values. A term must
    stand beside the value in at least two different texts, so copies of one text don't make
    its words suspicious. All ``total`` documents of the corpus count, copies included.
    """
    owner = ["kind", "value"]
    pairs = F.flatten(F.transform("spans", lambda s: F.transform(
        _words_beside(F.col("text"), s), lambda word: F.struct(s["kind"].alias("kind"), F.lower(s["value"]).alias("value"), word.alias("term")))))
    beside = staged(found.select("digest", F.inline(F.array_distinct(pairs))), "terms-beside-values")
    held = F.array_distinct(F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), F.lower(s["value"]).alias("value"))))
    values = found.select(F.inline(held)).groupBy(*owner).agg(F.count("*").alias("n_value"))
    kinds = found.select(F.explode(F.array_distinct("spans.kind")).alias("kind")).groupBy("kind").agg(F.count("*").alias("n_kind"))
    together = beside.groupBy(*owner, "term").agg(F.count("*").alias("n_both"), F.min("digest").alias("one"), F.max("digest").alias("other"))
    together = staged(together.where("one != other").drop("one", "other"), "terms-candidates")
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit(WORD), F.lit(0)))
    frequency = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    measured = together.join(frequency, "term").join(values, owner).join(kinds, "kind")
    both, value, kind, term, corpus = (c.cast("decimal(12,0)") for c in (*map(F.col, ("n_both", "n_value", "n_kind", "n_term")), F.lit(total)))
    revealing = measured.where((both * kind > value * term) & (both * both * corpus >= term * term * value)).select(*owner, "term")
    return beside.join(revealing, [*owner, "term"]).groupBy("digest").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def _term_spans(text: Column, terms: Column, values: Column) -> Column:
    """Places of the terms in a text, except those within values, which go anyway."""
    edge = r"[\p{L}\p{N}]"
    pattern = F.concat(F.lit(rf"(?iu)(?<!{edge})(?:"), F.array_join(terms, "|"), F.lit(rf")(?!{edge})"))
    apart = lambda t: ~F.exists(values, lambda v: (v["start"] < t["stop"]) & (t["start"] < v["stop"]))
    return F.filter(located(text, pattern, TERM, len(KINDS)), apart)


def cleaned(text: Column, spans: Column) -> Column:
    """``text`` with every span taken out: values and numbers give way to what they are, such
    as ``[email]`` or ``[number]``, other terms to nothing."""
    label = lambda s: (
        F.when(s["kind"] != TERM, F.concat(F.lit("["), s["kind"], F.lit("]"))).when(s["value"].rlike(r"\A\p{N}+\z"), "[number]").otherwise("")
    )

    def cut(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        # Spans of different kinds may overlap; the first one names the place.
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], kept, label(s))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def protect(docs: DataFrame) -> DataFrame:
    """doc_id, ``spans`` to take out of each text, and ``cleaned``: the text without them.

    ``spans`` (start, stop, kind, value; by start, then in the order of ``KINDS``, terms last)
    is empty where nothing was found, and ``cleaned`` is then NULL: the text can stay as it is.
    Null texts count as empty. Repeated rows and shared or missing ids are kept as they are;
    no documents give no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    held = F.size("spans") > 0
    rows = docs.select("doc_id", text.alias("text")).withColumn("spans", value_spans(F.col("text")))
    # Only texts that hold values are needed again.
    rows = staged(rows.select("doc_id", "spans", F.when(held, F.col("text")).alias("text"), F.when(held, F.sha2("text", 256)).alias("digest")), "personal-data")
    found = rows.where("digest is not null")
    terms = revealing_terms(found, docs, rows.count())
    with_terms = found.join(terms, "digest", "left").withColumn(
        "spans", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", _term_spans(F.col("text"), F.col("terms"), F.col("spans"))))))
    public = lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"), s["value"].alias("value"))
    everything = with_terms.select("doc_id", "spans", "text").unionByName(rows.where("digest is null").select("doc_id", "spans", "text"))
    return everything.select("doc_id", F.transform("spans", public).alias("spans"), F.when(held, cleaned(F.col("text"), F.col("spans"))).alias("cleaned"))


def protection_report(docs: DataFrame) -> DataFrame:
    """Per document: values of each kind, a checksum of where they lie, and all spans as text."""
    spelt = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    values = F.filter("spans", lambda s: s["kind"] != TERM)
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS]
    return protect(docs).select("doc_id", *counts, F.sha2(spelt(values), 256).alias("base_sha256"), spelt(F.col("spans")).alias("spans"))
