"""Strict parsing of one raw JSON log line into the fixed access-log fields.

A line is *blank* when it is empty or holds only spaces and tabs. A non-blank
line is *valid* when it is one JSON object whose declared keys are missing,
null, or hold a value of the declared JSON type (text for the seven text
fields, a JSON integer in range for ``status``, ``time_taken_ms`` (32-bit) and
``bytes`` (64-bit)). Everything else is *corrupt*.

The parse is Spark's own ``from_json`` in PERMISSIVE mode with partial results,
which already rejects strings or fractions in number fields, arrays, literals,
truncated text and plain text. Two gaps of ``from_json`` are closed with cheap
checks that only touch suspect lines:

* text after the closing brace is accepted by ``from_json``; a line must end
  with ``}`` (plus trailing spaces or tabs), and a line with several closing
  braces is parsed once more to see that it holds a single value;
* ``from_json`` stores any JSON value in a string field as its JSON text. A
  regular-expression hint finds lines where a text key is followed by a
  non-string, non-null value; only those lines are re-parsed as a variant to
  check the field's JSON type exactly.

Keeping the other fields of a line with one mistyped field relies on Spark's
``spark.sql.json.enablePartialResults`` (on by default); with it off, such a
line is still flagged corrupt, but all of its fields are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgepulse.schemas import ACCESS_LOG_SCHEMA, LOG_FIELD_NAMES, TEXT_FIELD_NAMES

CORRUPT_FIELD = "_corrupt_record"

PARSE_SCHEMA = T.StructType(ACCESS_LOG_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, **STRICT_JSON}

BLANK_LINE_PATTERN = r"^[ \t]*\z"
OBJECT_END_PATTERN = r"\}[ \t]*\z"
OBJECT_START_PATTERN = r"^[ \t]*\{"
SECOND_END_PATTERN = r"\}[^}]*\}"


def _text_key_hint(name: str) -> str:
    # A key of this name, then a value that starts with neither '"' nor 'n'
    # (the only JSON value starting with 'n' is null). In valid JSON an
    # unescaped quote cannot occur inside a string, so this only matches keys.
    return r'[{,][ \t]*"' + name + r'"[ \t]*:[ \t]*[^"n \t]'


def is_single_value(line: Column) -> Column:
    """False when text follows the line's first JSON value, such as a second object.

    ``from_json`` stops after one value. As the first element of an array, the
    value must be followed by the array's second element. Only lines with more
    than one closing brace can hide further text before their last one.
    """
    wrapped = F.from_json(F.concat(F.lit("["), line, F.lit(',"end"]')), "array<string>", STRICT_JSON)
    whole = F.coalesce((F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1)) == "end"), F.lit(False))
    return F.when(line.rlike(SECOND_END_PATTERN), whole).otherwise(F.lit(True))


def is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(BLANK_LINE_PATTERN)


def parse_struct(line: Column) -> Column:
    """``from_json`` of the line against the fixed schema plus a corrupt column."""
    return F.from_json(line, PARSE_SCHEMA, PARSE_OPTIONS)


def _any_text_key_hint() -> str:
    return r'[{,][ \t]*"(' + "|".join(TEXT_FIELD_NAMES) + r')"[ \t]*:[ \t]*[^"n \t]'


def text_screen(line: Column) -> Column:
    """True when some text key may hold a non-string value (a cheap screen).

    Best materialised once per line next to ``parse_struct``.
    """
    return line.rlike(_any_text_key_hint())


def text_field_mistyped(line: Column, name: str, screen: Column | None = None) -> Column:
    """True when the text field ``name`` holds a non-string, non-null JSON value.

    One combined regular expression (``screen``) screens every line; the
    per-field pattern and the exact variant check run only on lines that pass.
    """
    exact = F.coalesce(
        F.schema_of_variant(F.try_variant_get(F.try_parse_json(line), f"$.{name}", "variant")).isin(
            "STRING", "VOID"
        )
        == F.lit(False),
        F.lit(False),
    )
    if screen is None:
        screen = text_screen(line)
    return F.when(screen & line.rlike(_text_key_hint(name)), exact).otherwise(F.lit(False))


def parsed_fields(line: Column, parsed: Column, screen: Column | None = None) -> dict[str, Column]:
    """Column expressions for one line's parse, keyed by role.

    ``parsed`` is ``parse_struct(line)`` and ``screen`` is ``text_screen(line)``,
    best materialised once in columns beforehand so each line is decoded and
    screened once.

    Returns ``blank``; ``object``: the line is one JSON object (possibly with
    mistyped fields); ``corrupt``: non-blank and not valid; ``partial``: some
    field was mistyped; ``fields``: the ten fields with mistyped ones NULL.
    """
    blank = is_blank(line)
    structural_error = parsed[CORRUPT_FIELD].isNotNull()
    ends_as_object = line.rlike(OBJECT_END_PATTERN) & is_single_value(line)
    starts_as_object = line.rlike(OBJECT_START_PATTERN)
    text_bad = {name: text_field_mistyped(line, name, screen) for name in TEXT_FIELD_NAMES}
    any_text_bad = F.lit(False)
    for c in text_bad.values():
        any_text_bad = any_text_bad | c
    # A line is an object when it starts with '{', ends with '}', and Spark
    # could read it as a JSON value: either cleanly, or with only field-level
    # type errors, which a strict variant parse tells apart from syntax errors.
    is_object = (
        ~blank
        & starts_as_object
        & ends_as_object
        & F.when(structural_error, F.try_parse_json(line).isNotNull()).otherwise(parsed.isNotNull())
    )
    corrupt = ~blank & (structural_error | ~ends_as_object | any_text_bad | parsed.isNull())
    fields = {}
    for name in LOG_FIELD_NAMES:
        value = parsed[name]
        if name in text_bad:
            value = F.when(text_bad[name], F.lit(None).cast("string")).otherwise(value)
        fields[name] = value
    partial = structural_error | any_text_bad
    return {
        "blank": blank,
        "object": is_object,
        "corrupt": corrupt,
        "partial": partial,
        "fields": fields,
    }


def mistyped_fields(line: Column, fields: dict[str, Column]) -> Column:
    """Names of the declared keys whose values the typed parse rejected, in declared order.

    ``line`` is one JSON object and ``fields`` its parsed fields, mistyped ones NULL: a key is
    at fault when its field is NULL although the object holds a value other than null.
    """
    value = F.try_parse_json(line)
    kind = lambda name: F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant"))
    names = [F.when(field.isNull() & (kind(name) != "VOID"), F.lit(name)) for name, field in fields.items()]
    return F.array_compact(F.array(*names))
