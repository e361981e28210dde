"""The corpus pipeline on odd input: nulls, repeated rows, empty tables and clashing column names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edgepulse.llm.labelled import held_out

# The last columns have names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, confirmed boolean, odd_id long, odd_key long, stays string"
EXTRA = ("en", "a", 1, False, 3, 4, "x")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented texts; every fourth one holds a made-up insult and is labelled toxic."""
    random = np.random.default_rng(4)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join([*random.choice(words, 60), *(["gruntlesnout"] * 3 if i % 4 == 0 else [])]) for i in range(200)]
    rows = [(i, t, *EXTRA) for i, t in enumerate(texts)]
    rows += [rows[1], rows[1], (None, texts[2], *EXTRA), (900, None, *EXTRA), (901, "", *EXTRA), (902, texts[3], None, None, None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    ids = [r.doc_id for r in kept.where(~held_out(F.col("doc_id")) & F.col("doc_id").between(0, 199)).collect()]
    assert not [i for i in ids if i % 4 == 0] and len(set(ids)) > 100
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns
    # Of the repeated row and the copies under other ids, the first document stays; one text without words does.
    assert sorted(r.doc_id for r in single.collect()) == [*range(200), 900]


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("doc_id < 200 and doc_id % 4 = 1").count() > 0


def test_no_documents(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
