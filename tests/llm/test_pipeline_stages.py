"""Each pipeline stage on small made-up documents with missing ids, repeated rows and columns of their own."""

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, token_ids string"
ENGLISH = "the of and water people house where little morning after because their other would many first these world".split()
GERMAN = "der und nicht wasser menschen haus wenn kleine morgen nach weil ihre andere würde viele erste diese welt".split()
ITEM = "which seven rivers cross the northern border before they reach the sea in late autumn"


def prose(rng, words, n=120):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for i in range(60):
        language, words = rng.choice([("en", ENGLISH), ("de", GERMAN)])
        out.append((i if i % 5 else None, prose(rng, words), language, "s", 0, "x"))
    return out


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    pq.write_table(pa.table({"item_id": [1], "text": [ITEM]}), root / "benchmark.parquet")
    return str(root)


def run(spark, folder, name, rows):
    """The stage's rows; its input is stored first, as in the pipeline."""
    path = os.path.join(folder, f"in-{random.random()}")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return dict(corpus_pipeline.STAGES)[name](spark, spark.read.parquet(path), folder)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, folder, name):
    assert run(spark, folder, name, []).count() == 0


def test_language_stage_keeps_each_row_once(spark, folder, rows):
    junk = [(None, "12 34 ...", "en", "s", 0, "x"), (3, None, None, None, None, None)]
    got = run(spark, folder, "language ID", [*rows, rows[0], rows[1], *junk])
    assert got.columns == COLUMNS and Counter(map(tuple, got.collect())) == Counter([*rows, rows[0], rows[1]])


def test_jaccard_stage_keeps_one_of_alike_rows(spark, folder, rows):
    near = (99, rows[2][1] + " more", "en", "s", 0, "x")
    got = run(spark, folder, "n-gram Jaccard join", [*rows, rows[0], rows[1], rows[1], near]).collect()
    texts = Counter(r["text"] for r in got)
    assert len(got) == 60 and texts[rows[0][1]] == texts[rows[1][1]] == 1 and texts[near[1]] + texts[rows[2][1]] == 1


def test_repeated_text_stage_keeps_other_columns(spark, folder, rows):
    passage = "a passage of well over fifty letters, ö, that two documents have in common. "
    extra = [(200, passage + "first", "en", "a", 0, "y"), (201, passage + "second", None, "b", 0, None), (202, passage, "en", "c", 0, "z"), (203, None, "en", "d", None, "z")]
    got = [tuple(r) for r in run(spark, folder, "suffix-array dedup", [*rows, *extra]).collect() if r["source"] != "s"]
    assert sorted(got) == [(200, passage + "first", "en", "a", len(passage) + 5, "y"), (201, "second", None, "b", 6, None), (203, "", "en", "d", 0, "z")]


def test_benchmark_stage_drops_only_rows_with_an_item(spark, folder, rows):
    leaks = [(None, f"{rows[0][1]} {ITEM} {rows[1][1]}", "en", "s", 0, "x"), (1, ITEM.upper(), "en", "s", 0, "x")]
    got = run(spark, folder, "benchmark decontamination", [*rows, *leaks, rows[3]])
    assert got.columns == COLUMNS and Counter(map(tuple, got.collect())) == Counter([*rows, rows[3]])


def test_token_stage_returns_every_row(spark, folder, rows):
    assert run(spark, folder, "BPE encoding and decoding", [*rows, rows[0]]).count() == 61
