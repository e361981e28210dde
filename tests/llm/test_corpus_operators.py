"""Corpus operators against brute-force versions, on small invented rows that include odd ones."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from edgepulse.llm import (
    embedding_dedup,
    labelled,
    language_model,
    mixing,
    packing,
    quality_model,
    quality_rules,
    repeated_passages,
    simhash,
    token_counts,
    toxicity,
)
from edgepulse.llm.cutting_stock import plan_bins
from edgepulse.llm.hidden_markov import first_guess
from edgepulse.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, target string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    pick = lambda n: " ".join(random.choice(words, n))
    long, shared = pick(6000), pick(60)
    near = pick(400).split()
    return [
        None, "", " \n\t ", "one", "Two  words\n", pick(80), long, long, f"{pick(30)} {shared} {pick(30)}", f"{shared} {pick(50)}",
        " ".join(near), " ".join([*near[:200], "changed", *near[201:]]), "same line here\n" * 30, "é ß 漢字 <|endoftext|> it's",
        *[pick(60) for _ in range(12)],
    ]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns have names that the operators use themselves.
    rows = [(i, t, ["en", None][i % 2], ["a", "b", "c", None][i % 4], 0, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(n, linked):
    label = list(range(n))
    for a, b in linked:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def test_fingerprints_and_groups(docs, texts, empty):
    def expected(text):
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, 1))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [expected(t) for t in texts]
    label = _groups(len(texts), [(a, b) for a, b in combinations(range(len(texts)), 2) if (marks[a] ^ marks[b]).bit_count() <= 4])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{m:016x}", label[i]) for i, m in enumerate(marks)}
    assert simhash.near_duplicates(empty).count() == 0
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == set(label)


def test_first_document_is_chosen_by_row(spark):
    random = np.random.default_rng(8)
    a, b, c, d = (" ".join(f"w{i}" for i in random.integers(0, 10**6, 80)) for _ in range(4))
    # Whole rows repeat, two texts share id 5, and copies have no id.
    rows = [(1, a), (1, a), (5, a), (5, b), (None, b), (None, c), (None, c), (7, d), (None, None), (None, "")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, a), (5, b), (0, c), (7, d), (0, "")])


def test_crowded_tree_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    random = np.random.default_rng(2)
    marks = sorted({sum(1 << int(b) for b in random.choice(62, random.integers(0, 7), replace=False)) for _ in range(120)})
    frame = spark.createDataFrame([(m,) for m in marks], "mark long")
    found = [(marks.index(r.a), marks.index(r.b)) for r in simhash.links(frame).collect()]
    wanted = [(a, b) for a, b in combinations(range(len(marks)), 2) if (marks[a] ^ marks[b]).bit_count() <= 4]
    assert _groups(len(marks), found) == _groups(len(marks), wanted)


def test_repeated_passages(docs, texts, empty):
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone.update(range(at, at + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    for crowded in (repeated_passages.CROWDED_DOCUMENTS, 2, 0):  # with 0, every repeated anchor is split by window
        rows = repeated_passages.removal_report(docs, crowded).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert expected[7][1] == 6000
    trimmed = repeated_passages.remove_repeats(docs)
    assert trimmed.columns == docs.columns and 7 not in {r.doc_id for r in trimmed.collect()}
    assert repeated_passages.removal_report(empty).count() == 0


def test_quality_statistics(docs, texts, empty):
    for row in quality_rules.judge(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 1000 else None
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and row.n_dup_lines == len(lines) - len(set(lines))
        if twice is not None:
            covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
            assert row.n_repeat_words == len(covered)
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge(empty).count() == 0


def test_small_groups_have_limits_of_their_own(spark):
    random = np.random.default_rng(9)
    word = lambda n: "".join(random.choice(list("abcdefghijklmnop"), n))
    text = lambda n, mark="": " ".join(word(n) + mark for _ in range(60))
    # Invented texts: a rare language with long words, a small source full of symbols, and one odd document.
    rows = [(text(5), "aa", "web") for _ in range(300)]
    rows += [(text(14), "bb", "web") for _ in range(5)] + [(text(5, "#"), "aa", "code") for _ in range(60)] + [(text(30), "aa", "web")]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality_rules.judge(frame).collect() if not r.kept] == [365]


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mix_report(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    by_source = {}
    for r in rows:
        target, taken = by_source.get(r.doc_id % 4, (r.target, 0))
        by_source[r.doc_id % 4] = (target, taken + r.taken)
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    assert sum(t for t, _ in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mixing.mix_report(docs).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_report(empty).count() == 0


def test_packing_and_token_files_round_trip(spark, docs, texts, empty, workdir):
    coder = Tokenizer.from_file(tokenizer_path())
    ids = [e.ids for e in coder.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = packing.pack(docs, tokenizer_path()).collect()
    for i, expected in enumerate(ids):
        mine = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        at = 0
        for start, length, crc in mine:
            assert start == at and crc == zlib.crc32(np.array([*expected, 1][at : at + length], "<u4").tobytes())
            at += length
        assert at == len(expected) + 1
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert packing.pack(empty, tokenizer_path()).count() == 0
    coder.encode_special_tokens = True
    plain = [len(e.ids) for e in coder.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    token_counts.write_token_files(docs, tokenizer_path(), os.path.join(workdir, "ids"))
    for block in (7, 1 << 20):  # tiny blocks split documents and their keys
        found = token_counts.count_tokens(spark, os.path.join(workdir, "ids"), block_tokens=block).collect()
        assert sorted((r.doc_id, r.n_tokens) for r in found) == list(enumerate(plain))


def test_workers_keep_no_tokenizer_after_packing(spark, docs):
    def held(batches):
        import gc

        import pyarrow as pa

        for _ in batches:
            found = sum(type(x).__name__ == "WordTokenizer" for x in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"found": pa.array([found], pa.int64())})

    assert packing.pieces(docs, tokenizer_path()).count() > 0
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, cores, 1, cores).mapInArrow(held, "found long").collect()
    assert sum(r.found for r in rows) == 0


def test_bins_hold_every_item():
    counts = np.random.default_rng(1).integers(0, 50, 64)
    plan = plan_bins(counts, 64)
    assert (sum(p * n for p, n in plan) == counts).all()
    assert all((p * np.arange(1, 65)).sum() <= 64 for p, _ in plan) and plan_bins(np.zeros(64, int), 64) == []


def test_embedding_links(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    vectors = np.concatenate((base, base[:20] + random.normal(size=(20, 16)) * 0.1, base[:5]))
    rows = [(i, v.tolist(), i % 20 % 2) for i, v in enumerate(vectors)]
    rows += [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, vectors[0].tolist(), None), (104, [None] * 16, 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = [(a, b) for a, b in combinations(range(65), 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    label = _groups(65, pairs)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(frame).collect()}
    wanted = {i: (sum(i in p for p in pairs), label[i]) for i in range(65)}
    assert got == wanted | {i: (0, i) for i in range(100, 105)}


def test_many_dense_groups_keep_all_links(spark):
    random = np.random.default_rng(4)
    vectors = np.repeat(random.normal(size=(100, 48)), 40, axis=0) + random.normal(size=(4000, 48)) * 0.02
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(frame).collect()}
    assert got == {i: (39, i // 40 * 40) for i in range(4000)}


def test_forward_recursion_is_exact():
    model = first_guess(2, np.array([0.2, 0.3, 0.5]))
    sequence = np.array([0, 2, 1, 1], np.uint16)
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * model.emit[path[0], sequence[0]]
        for a, b, s in zip(path, path[1:], sequence[1:], strict=False):
            chance *= model.step[a, b] * model.emit[b, s]
        total += chance
    assert model.log10_likelihoods([sequence, sequence[:0]])[0] == pytest.approx(np.log10(total))


def test_language_model_base_score(docs, texts, empty):
    from collections import Counter

    split = [[*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None] for t in texts]
    counts = Counter(w for i, s in enumerate(split) if zlib.crc32(str(i).encode()) % 5 != 1 for w in s)
    whole, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_documents(docs).collect():
        words = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), whole)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (whole + 0.5 * (kinds + 1))) for w in words))
        assert r.score < 0
    assert language_model.score_documents(empty).count() == 0


def test_classifiers_on_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    for module, column in ((toxicity, "toxic"), (quality_model, "quality")):
        scored = module.score_documents(docs, module.train(docs, labels)).join(labels, "doc_id").filter("held_out")
        rows = scored.select("predicted", column).collect()
        assert sum(a == b for a, b in rows) >= 0.95 * len(rows)


def test_small_shares_still_draw_documents(spark, docs):
    rows = spark.range(1 << 25).withColumnRenamed("id", "doc_id")
    assert 0 < labelled.bounded_sample(rows, 100, 100 << 21).count() < 50
    labels = spark.createDataFrame([(i, 1) for i in range(1000, 1010)], "doc_id long, toxic int")
    with pytest.raises(ValueError, match="labelled toxic"):
        toxicity.train(docs, labels)


def test_classifiers_without_labels(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for module in (toxicity, quality_model):
        model = module.train(docs, labels)
        assert module.score_documents(docs, model).count() == docs.count()
        assert module.score_documents(empty, model).count() == 0


def test_expected_counts_equal_all_state_paths():
    model = first_guess(2, np.array([0.2, 0.3, 0.5]))
    sequence = np.array([0, 2, 1, 1], np.uint32)
    start, step, emit, total = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 3)), 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = model.start[path[0]] * np.prod([model.emit[p, s] for p, s in zip(path, sequence, strict=True)])
        chance *= np.prod([model.step[a, b] for a, b in zip(path, path[1:], strict=False)])
        total += chance
        start[path[0]] += chance
        for a, b in zip(path, path[1:], strict=False):
            step[a, b] += chance
        for p, s in zip(path, sequence, strict=True):
            emit[p, s] += chance
    got = model.counts([sequence])
    for a, b in zip(got, (start / total, step / total, emit / total, np.log10(total)), strict=True):
        assert a == pytest.approx(b)


def test_frequent_words_never_exceed_the_limit(spark):
    counts = spark.createDataFrame([(b"a", 90), (b"b", 40), (b"c", 40), (b"d", 40), (b"e", 1)], "word binary, n long")
    for most, words in ((0, []), (1, [b"a"]), (3, [b"a"]), (4, [b"a", b"b", b"c", b"d"]), (9, [b"a", b"b", b"c", b"d", b"e"])):
        assert language_model.frequent_words(counts, most)[0] == words


def test_rare_words_are_looked_up_exactly(docs, monkeypatch):
    score = lambda: sorted((r.doc_id, r.n_known, round(r.base_score, 6)) for r in language_model.score_documents(docs).collect())
    whole = score()
    monkeypatch.setattr(language_model, "LISTED_WORDS", 5)
    monkeypatch.setattr(language_model, "SYMBOL_GROWTH", 0.2)
    assert score() == whole
