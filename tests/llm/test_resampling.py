"""Importance resampling against a plain-Python version on invented texts."""

import hashlib
import math
import re
from collections import Counter
from itertools import pairwise
from zlib import crc32

import pytest

from edgepulse.llm import resampling

SCHEMA = "doc_id long, text string, range int, weight string, n long, eligible boolean"


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + ([" ".join(p) for p in pairwise(words)] if longest == 2 else []), len(words)


def _expected(docs, target, longest, buckets, share, least):
    count = lambda texts: Counter(crc32(f.encode()) % buckets for t in texts for f in _features(t, longest)[0])
    s, t = count(x[1] for x in docs), count(target)
    big_s, big_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, text in docs:
        found, n_words = _features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b in (crc32(f.encode()) % buckets for f in found))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    order = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = len(order) * share // 100
    ranks = Counter((*r[:4], i + 1 if i < drawn else None) for i, r in enumerate(order))
    return ranks + Counter((*r[:4], None) for r in rows if r[4] < least)


@pytest.fixture(scope="module")
def texts():
    topics = ["solve the equation for X and show each step", "the weather in town is mild today", "Écrire 漢字 über-uns, don't_stop 3.14 <b>"]
    made = [f"{topics[i % 3]} {' '.join(f'w{(i * k) % 97}' for k in range(i % 25))}" for i in range(120)]
    return [(i, t) for i, t in enumerate([None, "", " .,- ", "one", "word " * 30000, "x" * 70000, *made])] + [(7, made[1])] * 3 + [(None, made[2])] * 2


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_a_plain_version(spark, texts, longest, monkeypatch):
    # With a high bar only a few runs are frequent, so both kinds occur.
    monkeypatch.setattr(resampling, "FREQUENT", 2000)
    target = ["Solve the equation", "show each step for x", None]
    docs = spark.createDataFrame([(i, t, 1, "x", 2, None) for i, t in texts], SCHEMA).repartition(3)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, aims, longest, buckets=500, share=30, min_words=8)
    assert Counter(map(tuple, got.collect())) == _expected(texts, target, longest, 500, 30, 8)
    table = resampling.frequent_runs(docs.selectExpr("cast(text as binary) text"), longest)
    assert b"the" in table and (b"solve the" in table) == (longest == 2) and len(table) <= 2000 * longest


def test_drawn_documents_resemble_the_target(spark, texts):
    aims = spark.createDataFrame([("solve the equation for x and show each step",)] * 20, "text string")
    docs = spark.createDataFrame([(i, t) for i, t in texts if i is not None], "doc_id long, text string")
    drawn = resampling.resample(docs, aims, share=20, min_words=8).where("rank is not null").join(docs.dropDuplicates(["doc_id"]), "doc_id").collect()
    assert sum("equation" in r.text for r in drawn) > 0.9 * len(drawn)


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "x", 2, None) for i, t in texts], SCHEMA)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == len(texts)
