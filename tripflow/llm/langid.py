"""Language identification by a sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed letter n-grams. The weights are learned
with follow-the-regularised-leader, whose elastic-net penalty leaves most of
them at zero, and the scores are then calibrated by a temperature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches

BUCKETS = 1 << 15
UNKNOWN = "und"


@dataclass(frozen=True)
class Training:
    """How the model is fitted. At most about ``per_language`` texts of each language are learned from."""

    per_language: int = 1200
    epochs: int = 4
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 2e-4
    l2: float = 1e-4
    calibration_share: float = 0.2
    seed: int = 11


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    idf: np.ndarray
    temperature: float


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Counts of hashed one- to three-letter sequences; other characters end a word. None without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters[codes]
    if not is_letter.any():
        return None
    codes = np.concatenate([[0], np.where(is_letter, codes, 0), [0]]).astype(np.uint32)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (one[2:] >> np.uint32(5))) * np.uint32(0xC2B2AE35)
    gap = codes == 0
    keep = (one[~gap], two[~(gap[:-1] & gap[1:])], three[~gap[1:-1]])
    return np.bincount(np.concatenate(keep) >> np.uint32(17), minlength=BUCKETS)


def tfidf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices and unit-length weights of the n-grams that occur."""
    at = np.flatnonzero(counts)
    weights = (1 + np.log(counts[at])) * idf[at]
    return at, weights / (np.linalg.norm(weights) or 1.0)


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[int, np.ndarray]:
    """In how many texts each hashed n-gram occurs, and the number of texts with letters; over all of ``docs``."""

    def count(batches):
        letters, seen = letter_table(), np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts = gram_counts(text, letters) if text else None
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["gram", "n"])

    partial = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "gram int, n long")
    totals = np.zeros(BUCKETS + 1, np.int64)
    for row in partial.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket of n-grams
        totals[row["gram"]] = row["n"]
    return int(totals[-1]), totals[:-1]


def sampled(docs: DataFrame, id_col: str, lang_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` rows of every language, chosen by a hash of the id. ``sizes`` has one row per language."""
    sizes = docs.groupBy(lang_col).agg(F.count("*").alias("_size"))
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    return docs.join(F.broadcast(sizes), lang_col).where(chance * F.col("_size") < per_language).drop("_size")


def fit(docs: DataFrame, training: Training = Training(), id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from labelled texts. Rows without a text, letters or a language teach nothing; with no such row the model knows no language."""
    known = docs.select(F.col(id_col), F.col(text_col).cast("string").alias(text_col), F.col(lang_col).cast("string").alias(lang_col))
    known = known.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    n_texts, seen = document_frequencies(known, text_col)
    idf = np.log((1 + n_texts) / (1 + seen)) + 1

    def make():
        letters = letter_table()

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            found = [gram_counts(text, letters) for text in batch.column(1).to_pylist()]
            at = [np.flatnonzero(c) if c is not None else np.zeros(0, np.int64) for c in found]
            counts = [c[i].astype(np.int32).tobytes() if c is not None else b"" for c, i in zip(found, at, strict=True)]
            return {"lang": batch.column(0), "at": [i.astype(np.uint16).tobytes() for i in at], "counts": counts}

        return work

    rows = map_batches(sampled(known, id_col, lang_col, training.per_language).select(lang_col, text_col), make, "lang string, at binary, counts binary").collect()
    rows = sorted((r for r in rows if r["at"]), key=lambda r: (r["lang"], r["at"], r["counts"]))
    languages = sorted({r["lang"] for r in rows})
    examples = []
    for row in rows:
        at, counts = np.frombuffer(row["at"], np.uint16).astype(np.int64), np.frombuffer(row["counts"], np.int32)
        weights = (1 + np.log(counts)) * idf[at]
        examples.append((at, weights / np.linalg.norm(weights), languages.index(row["lang"])))
    return _fit_weights(examples, languages, idf, training)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _fit_weights(examples: list, languages: list[str], idf: np.ndarray, training: Training) -> LanguageModel:
    shape = (BUCKETS + 1, max(len(languages), 1))  # the last row is the bias
    z, n = np.zeros(shape), np.zeros(shape)

    def weights(at: np.ndarray) -> np.ndarray:
        zs = z[at]
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - training.l1, 0)
        return -shrunk / ((training.beta + np.sqrt(n[at])) / training.alpha + training.l2)

    order = np.random.default_rng(training.seed).permutation(len(examples))
    held = order[: int(len(order) * training.calibration_share)]
    for epoch in range(training.epochs):
        for i in np.random.default_rng(training.seed + epoch).permutation(order[len(held) :]):
            at, x, label = examples[i]
            at, x = np.append(at, BUCKETS), np.append(x, 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / training.alpha * w
            n[at] += gradient**2
    learned = weights(np.arange(BUCKETS + 1))
    temperature = 1.0
    if len(held):
        scores = np.array([examples[i][1] @ learned[examples[i][0]] + learned[-1] for i in held])
        truth = np.array([examples[i][2] for i in held])
        grid = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
        losses = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in grid]
        temperature = float(grid[int(np.argmin(losses))])
    return LanguageModel(languages, learned[:-1], learned[-1], idf, temperature)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (its calibrated probability) of every whole text.

    A text that is null or has no letters is ``und`` with score 0, as is every
    text if the model knows no language. Other columns are not carried along.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the number of buckets
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        known, letters = shared.value, letter_table()

        def one(text: str | None) -> tuple[str, float]:
            counts = gram_counts(text, letters) if text and known.languages else None
            if counts is None:
                return UNKNOWN, 0.0
            at, x = tfidf(counts, known.idf)
            chances = _softmax((x @ known.weights[at] + known.bias) / known.temperature)
            best = int(np.argmax(chances))
            return known.languages[best], float(chances[best])

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            found = [one(text) for text in batch.column(1).to_pylist()]
            return {"id": batch.column(0), "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

        return work

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), make, f"`{id_col}` {kind}, lang_pred string, score double")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for the documents that a model never learns from: one fold by the CRC-32 of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, by a model that never sees one quarter of them."""
    model = fit(docs.where(~held_out("doc_id", 4, 2)))
    return predict(docs, model).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
