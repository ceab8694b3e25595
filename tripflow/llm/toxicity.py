"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic text too, so its risk as "not toxic" is corrected by
the share of toxic text (the class prior). The corrected part may not fall below
zero; where a batch would push it there, the step goes the other way.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches
from tripflow.llm.langid import held_out

WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class Training:
    """At most about ``positives`` toxic and ``unlabelled`` other texts are learned from; ``features`` words and word beginnings are used."""

    positives: int = 6000
    unlabelled: int = 10_000
    features: int = 600
    least_texts: int = 8
    epochs: int = 60
    rate: float = 0.05
    decay: float = 1e-3
    seed: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    words: dict[str, int]
    weights: np.ndarray
    bias: float


BEGINNINGS = range(3, 8)


def vocabulary(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def clues(word: str) -> list[str]:
    """A word and its beginnings, which inflected and compound forms share."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n < len(word))]


class KnownClues(dict):
    """For each word the numbers of its clues that the model uses; starts anew when full, so memory stays bounded."""

    def __init__(self, numbers: dict[str, int]) -> None:
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 500_000:
            self.clear()
        found = self[word] = tuple(self.numbers[c] for c in clues(word) if c in self.numbers)
        return found

    def of(self, text: str | None) -> list[int]:
        return sorted({n for word in vocabulary(text) for n in self[word]})


def telling_words(sample: DataFrame, training: Training) -> dict[str, int]:
    """The clues whose share of toxic texts exceeds that of unlabelled ones most, in standard errors."""

    def make():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            return {"toxic": batch.column(0), "words": [list({c for w in vocabulary(t) for c in clues(w)}) for t in batch.column(1).to_pylist()]}

        return work

    words = map_batches(sample, make, "toxic boolean, words array<string>").select("toxic", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u"))
    sizes = sample.agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u")).first()
    n_p, n_u = max(sizes["p"], 1), max(sizes["u"], 1)
    share = (F.col("p") + F.col("u")) / (n_p + n_u)
    z = (F.col("p") / n_p - F.col("u") / n_u) / F.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u) + 1e-12)
    best = counts.where((F.col("p") + F.col("u") >= training.least_texts) & (F.col("p") / n_p > F.col("u") / n_u)).orderBy(z.desc(), "word").limit(training.features)
    return {row["word"]: n for n, row in enumerate(best.collect())}


def fit(docs: DataFrame, labels: DataFrame, training: Training = Training(), id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from ``docs`` and the rows of ``labels`` (``id_col``, toxic); without toxic texts every score is low."""
    docs = docs.select(id_col, text_col)
    marks = labels.where("toxic is not null").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    prior_row = docs.select(id_col).join(marks, id_col).agg(F.avg("toxic").alias("share"), F.sum("toxic").alias("n")).first()
    prior, n_toxic = float(prior_row["share"] or 0), int(prior_row["n"] or 0)
    if not n_toxic:
        return ToxicityModel({}, np.zeros(0), -4.0)
    n_docs = docs.count()
    chance = F.pmod(F.xxhash64(F.col(id_col), F.lit("toxicity sample")), F.lit(1_000_000)) / 1_000_000
    chosen = docs.select(id_col).join(marks.where("toxic = 1"), id_col, "left").select(F.col(id_col), F.col("toxic").isNotNull().alias("toxic"))
    chosen = chosen.where((F.col("toxic") & (chance * n_toxic < training.positives)) | (~F.col("toxic") & (chance * n_docs < training.unlabelled)))
    # About as many ids as there are positives and unlabelled texts in the sample, however large the corpus is.
    sample = docs.join(F.broadcast(chosen), id_col).select("toxic", F.col(text_col).cast("string")).checkpoint()
    words = telling_words(sample, training)

    def make():
        known = KnownClues(words)

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            found = [known.of(t) for t in batch.column(1).to_pylist()]
            return {"toxic": batch.column(0), "at": [np.array(f, np.uint16).tobytes() for f in found]}

        return work

    rows = sorted(map(tuple, map_batches(sample, make, "toxic boolean, at binary").collect()))
    toxic = np.array([r[0] for r in rows], bool)
    x = np.zeros((len(rows), len(words)), np.float32)
    for n, (_, at) in enumerate(rows):
        x[n, np.frombuffer(at, np.uint16)] = 1
    weights, bias = _fit_weights(x, toxic, prior, training)
    return ToxicityModel(words, weights, bias)


def _fit_weights(x: np.ndarray, toxic: np.ndarray, prior: float, training: Training) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a linear classifier under the logistic loss, with Adam."""
    random = np.random.default_rng(training.seed)
    w = np.zeros(x.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior)) if prior < 1 else 4.0
    first, second, step = np.zeros_like(w), np.zeros_like(w), 0
    p_rows, u_rows = np.flatnonzero(toxic), np.flatnonzero(~toxic)
    batches = max(1, len(u_rows) // 1000)

    def chance(rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x[rows] @ w[:-1] + w[-1], -30, 30)))

    def slope(rows: np.ndarray, error: np.ndarray) -> np.ndarray:
        return np.append(error @ x[rows], error.sum()) / max(len(rows), 1)

    for _ in range(training.epochs):
        for p, u in zip(np.array_split(random.permutation(p_rows), batches), np.array_split(random.permutation(u_rows), batches), strict=True):
            if not len(p):
                continue
            on_p, on_u = chance(p), chance(u)
            as_clean = -np.log(1 - on_u + 1e-12).mean() if len(u) else 0.0
            corrected = as_clean - prior * -np.log(1 - on_p + 1e-12).mean()
            clean_slope = slope(u, on_u) - prior * slope(p, on_p)
            gradient = prior * slope(p, on_p - 1) + clean_slope if corrected >= 0 else -clean_slope
            gradient[:-1] += training.decay * w[:-1]
            step += 1
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            w -= training.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every whole text; a null or empty text gets the score of a text without telling words."""
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        known, weights = KnownClues(model.words), model.weights

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            sums = [weights[np.array(known.of(t), np.int64)].sum() for t in batch.column(1).to_pylist()]
            return {"id": batch.column(0), "score": 1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.bias, -30, 30)))}

        return work

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), make, f"`{id_col}` {kind}, score double")


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, by a model that never sees one fifth of them."""
    held = held_out("doc_id", 5, 0)
    found = score(docs, fit(docs.where(~held), labels))
    return found.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
