"""The text operators applied to whole tables of a data folder; each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import bpe, decontaminate, jaccard, langid, licences, lines, mixture, pages, phrases, spelling, suffixes, toxicity, whitening


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``, which every run needs."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_folder(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of BPE tokens and digests of the ids and of the decoded text."""
    return bpe.token_digest(table(spark, data_dir, "documents"), vocabulary_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with a calibrated score."""
    return langid.predicted_languages(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return jaccard.similar_documents(table(spark, data_dir, "documents"))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract(table(spark, data_dir, "pages"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with edits, and how much of it."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from confirmed toxic and unlabelled texts."""
    return toxicity.scored_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; its source is the host whose frequent lines are removed."""
    return lines.judged(table(spark, data_dir, "documents")).drop("n_words_left")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much text repeats documents with smaller ids, and a digest of the rest."""
    return suffixes.removal_digest(table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names."""
    return licences.scan(table(spark, data_dir, "documents"))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words repeat phrases that occur earlier, and a digest of the rest."""
    return phrases.phrase_digest(table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual form and root of every frequent word of the documents."""
    return spelling.spelling_variants(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes of every document."""
    return mixture.document_mix(table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading whitened components of every embedding."""
    return whitening.whitened(table(spark, data_dir, "embeddings"))
