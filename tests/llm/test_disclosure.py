"""Personal data and revealing terms, against a plain-Python reading. All values are made up."""

import hashlib
import re

import pytest

from edgepulse.llm import disclosure

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, spans int, digest string, terms string, value string"


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _values(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if _valid(kind, m[0])]
    return [f"{kind}:{start}:{stop}" for start, _, stop, kind in sorted(found)]


TEXTS = [
    None, "", "nothing here", "a@b.c", "é😀a@b.c_d@e.f-g, x@y and .@-.-", "a@b.c.", "@@ a@b@c.d", "1.2.3.4.5.6.7.8", "1.2.3.999.5.6.7.8", "300.1.2.3.4", "000.1.2.0255",
    "4111 1111 1111 1111", "4111-1111 1111  1111", "card 4111111111111111-", "14111111111111111", "0" * 14, "0" * 20, "3782 822463 10005 1", "5 5-5",
    "+1 (017) 555-7713", "+1234567890 12345", "+49.30.123456-", "+1 2", "++12345678901", "+4111111111111111", "1.1.1.1@2.2.2.2",
    "9" * 6000 + " " + "a" * 6000 + "@", "1 " * 30000, "a@" + "b." * 20000 + "c", "1." * 4000 + "1", "+" + "1-" * 20000,
]


@pytest.fixture(scope="module")
def report(spark):
    # The last columns have names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, 1, "x", "y", "z") for i, t in enumerate([*TEXTS, TEXTS[3]])], SCHEMA)
    return {r.doc_id: r for r in disclosure.protection_report(docs).collect()}


@pytest.mark.parametrize("at", range(len(TEXTS)))
def test_values_match_a_plain_reading(report, at):
    expected = _values(TEXTS[at] or "")
    row = report[at]
    assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == expected
    assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
    assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(s.startswith(kind) for s in expected) for kind in PATTERNS]


def test_terms_that_give_a_value_away(spark):
    common = "the team will answer your letter within a week"
    texts = [f"{common} {w}" for w in ("soon", "later", "Quill", "today")]
    texts += [f"{common} no{i} mail p{i}@shop.example" for i in range(10)]
    # Quillfeather and room 4711 stand beside one address in different texts; copies of one text prove nothing.
    texts += ["Ask QUILLFEATHER in 4711, the owner: q@feather.example", "Quillfeather (4711) answers the mail to Q@feather.example. Yes, quillfeather."]
    texts += ["Zanzibar office, write to z@zanzibar.example"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in disclosure.protect(docs).collect()}
    assert len(got) == len(texts)
    assert got[14].cleaned == "Ask  in [number], the owner: [email]"
    assert got[15].cleaned == " ([number]) answers the mail to [email]. Yes, ."
    assert [(s.kind, s.value) for s in got[15].spans] == [("term", "Quillfeather"), ("term", "4711"), ("email", "Q@feather.example"), ("term", "quillfeather")]
    assert {got[i].cleaned for i in range(16, 21)} == {"Zanzibar office, write to [email]"}
    assert got[4].cleaned == f"{common} no0 mail [email]"
    assert all(got[i].cleaned is None and got[i].spans == [] for i in range(4))


def test_no_documents(spark):
    assert disclosure.protection_report(spark.createDataFrame([], SCHEMA)).count() == 0
