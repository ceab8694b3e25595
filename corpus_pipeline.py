"""Turn raw documents into token sequences ready for training.

Each stage works on what the one before it kept, and is written as Parquet and
read again, so that a lost executor or a failed stage repeats one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, decontaminate, jaccard, langid, suffixes
from tripflow.llm.queries import checkpoint_folder, table, vocabulary_path

LEAST_LANGUAGE_SCORE = 0.3


ROW = "_corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """Add a number of its own to every row, as ids can be missing or repeated.

    Stages read stored tables, whose rows get the same numbers each time.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters or with a score near chance go."""
    rows = numbered(docs)
    found = langid.predict(rows, langid.fit(docs), ROW).where(f"score >= {LEAST_LANGUAGE_SCORE}")
    return rows.join(found.select(ROW), ROW, "left_semi").select(*docs.columns)


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of equal rows; texts without words all stay."""
    return jaccard.one_of_each(numbered(docs), ROW).select(*docs.columns)


def new_text_only(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; a document with nothing else goes.

    Earlier is what has a smaller id. Null texts become empty.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("c"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("others"))
    kept = suffixes.without_repeats(packed, carried="others").where("length(kept) > 0 or n_bytes = 0")
    whole, mended = F.expr("try_validate_utf8(string(kept))"), F.expr("make_valid_utf8(string(kept))")  # a cut can split a character
    text = F.coalesce(whole, F.translate(mended, "\ufffd", ""))
    named = kept.select("doc_id", text.alias("text"), *[F.col(f"others.c{i}").alias(c) for i, c in enumerate(others)])
    return named.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.without_leaks(numbered(docs), table(spark, data_dir, "benchmark"), id_col=ROW).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, vocabulary_path())


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_per_group),
    ("suffix-array dedup", new_text_only),
    ("benchmark decontamination", without_benchmark),
    ("BPE encoding and decoding", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; stage results go under ``spark.checkpoint.dir``."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
