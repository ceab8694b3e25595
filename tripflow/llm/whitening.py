"""Whitening of embeddings by slicing the spectrum of their covariance.

The covariance is exact: vectors are put on a grid of whole numbers, centred near
their mean, and multiplied as integers. How many of its eigenvalues lie above a
value follows from the signs in an LDL^T factorisation of the shifted matrix.
Bisection by these counts isolates each leading eigenvalue, Rayleigh quotient
iteration then finds it with its vector, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT = 2**53  # whole numbers below it are exact in double precision
LARGEST = 2.0**50


def eigenvalues_above(matrix: np.ndarray, value: float) -> int:
    """Number of eigenvalues of a symmetric matrix above ``value``, by the inertia of its shifted LDL^T factors."""
    rest, above = matrix - value * np.eye(len(matrix)), 0
    while len(rest):
        size, every = np.abs(rest), np.arange(len(rest))
        one = int(size.diagonal().argmax())
        pair = [int(i) for i in np.unravel_index(size.argmax(), size.shape)]
        if size[one, one] >= 0.64 * size[pair[0], pair[1]]:
            if not rest[one, one]:
                break  # only zeros are left
            above += int(rest[one, one] > 0)
            keep = np.delete(every, one)
            rest = rest[np.ix_(keep, keep)] - np.outer(rest[keep, one], rest[keep, one] / rest[one, one])
        else:  # a block whose determinant is negative: one eigenvalue on each side
            above += 1
            keep = np.delete(every, pair)
            side = rest[np.ix_(keep, pair)]
            rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pair, pair)], side.T)
    return above


def _solved(matrix: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve with the shifted matrix; a shift that is an eigenvalue to the last bit is moved by ``least``."""
    try:
        out = np.linalg.solve(matrix - shift * np.eye(len(matrix)), right)
        if np.isfinite(out).all():
            return out
    except np.linalg.LinAlgError:
        pass
    return np.linalg.solve(matrix - (shift + least) * np.eye(len(matrix)), right)


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Directions without variance are left out, so there can be fewer than ``most``.
    Eigenvalues that double precision cannot part get an orthonormal basis of
    their common space.
    """
    scale = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    least = 4 * len(matrix) * np.finfo(float).eps * scale
    most = min(most, eigenvalues_above(matrix, least)) if scale else 0
    rng = np.random.default_rng(1)
    values, vectors = np.zeros(0), np.zeros((len(matrix), 0))
    counts = {scale * 1.01: 0, least: most}

    while len(values) < most:
        done = len(values)
        high = min(v for v, above in counts.items() if above <= done)
        low = max((v for v, above in counts.items() if above > done and v < high), default=least)
        own = counts[low] - done
        start = rng.standard_normal((len(matrix), 1))
        while high - low > least:
            if own == 1 and counts[high] == done and high - low < 0.1 * high:
                value, vector = _refined(matrix, (low + high) / 2, start, vectors, least)
                near = 8 * least
                if low <= value <= high and eigenvalues_above(matrix, value + near) <= done < eigenvalues_above(matrix, value - near):
                    values, vectors = np.append(values, value), np.column_stack([vectors, vector])
                    break
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if counts[middle] > done else (low, middle)
            own = counts[low] - done
        else:  # one or more eigenvalues in an interval as narrow as rounding errors
            own = min(max(own, 1), most - done)
            basis = rng.standard_normal((len(matrix), own))
            for _ in range(4):
                basis = _solved(matrix, low, _apart(basis, vectors), least)
                basis = np.linalg.qr(_apart(basis, vectors))[0]
            values = np.append(values, np.einsum("ij,ij->j", basis, matrix @ basis))
            vectors = np.column_stack([vectors, basis])
    return values, vectors


def _apart(block: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The block without its share of the vectors found before."""
    return block - found @ (found.T @ block)


def _refined(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """Eigenvalue and vector by inverse iteration near ``shift``, then Rayleigh quotient iteration."""
    value = shift
    for step in range(12):
        vector = _apart(_solved(matrix, value, vector, least), found)
        vector /= np.linalg.norm(vector)
        quotient = (vector.T @ matrix @ vector).item()
        if np.linalg.norm(matrix @ vector - quotient * vector) <= least / 4:
            return quotient, vector[:, 0]
        value = quotient if step >= 2 else shift
    return value, vector[:, 0]


@dataclass(frozen=True)
class Whitening:
    """Exact count and sums of the fitted vectors, and what turns a centred vector into whitened components."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vectors: DataFrame, id_col: str, vector_col: str, steps: int, offset: int) -> DataFrame:
    """``id`` and ``x``, the whole numbers floor(steps * entry) + offset of every usable vector.

    Left out are null vectors and those with an entry that is null, not finite or
    beyond 2**50. If lengths differ, only the most frequent length stays.
    """
    double = F.transform(vector_col, lambda c: c.cast("double"))
    usable = F.forall(double, lambda c: F.coalesce(F.abs(c) < F.lit(LARGEST), F.lit(False)))
    points = vectors.where(F.col(vector_col).isNotNull()).where(usable & (F.size(vector_col) > 0))
    points = points.select(F.col(id_col).alias("id"), F.transform(double, lambda c: F.floor(c * steps) + F.lit(offset).cast("long")).alias("x"))
    lengths = points.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return points if lengths is None else points.where(F.size("x") == lengths["length"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(points: np.ndarray) -> np.ndarray:
    """Sum of the outer products of rows of whole numbers, as Python integers."""
    largest = int(np.abs(points).max(initial=0)) ** 2
    if largest >= EXACT:
        own = points.astype(object)
        return own.T @ own
    rows = max(1, EXACT // max(largest, 1))
    parts = [points[i : i + rows].astype(float) for i in range(0, len(points), rows)]
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts)


def fit(points: DataFrame, components: int) -> Whitening | None:
    """Fit on every distinct vector ``x`` once; None if there is none.

    What reaches the driver has the size of the covariance matrix, however many
    vectors there are.
    """
    listed = points.select("x").distinct().checkpoint()
    sums = listed.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s")).orderBy("i").collect()
    if not sums:
        return None
    n, total = sums[0]["n"], [int(r["s"]) for r in sums]
    centre = np.array([(2 * s + n) // (2 * n) for s in total])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if len(batch):
                part = _exact_products(_matrix(batch.column(0)) - centre)
                own = part if own is None else own + part
        if own is not None:
            i, j = np.triu_indices(len(own))
            entries = own[i, j]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (i, j, entries >> 32, entries & 0xFFFFFFFF)], ["i", "j", "high", "low"])

    whole = F.sum(F.col("high").cast("decimal(38,0)")), F.sum("low")
    entries = listed.mapInArrow(products, "i long, j long, high long, low long").groupBy("i", "j").agg(*[w.alias(k) for w, k in zip(whole, ("high", "low"), strict=True)]).collect()
    rest = [s - n * int(c) for s, c in zip(total, centre, strict=True)]
    covariance = np.zeros((len(total), len(total)))
    for row in entries:
        i, j = row["i"], row["j"]
        covariance[i, j] = covariance[j, i] = (n * ((int(row["high"]) << 32) + row["low"]) - rest[i] * rest[j]) / (n * n)
    values, vectors = leading_components(covariance, components)
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, total, values, vectors, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Leading whitened components of every usable vector (see :func:`on_grid`), one row each.

    Returns ``id_col``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors fitted), ``deviation`` (squared distance from the mean times n squared,
    exact; null if no long holds it), ``whitened``, ``explained`` (the component's
    share of the variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity). Repeated vectors count once in the
    fit and each get their rows. Components without variance have no rows.
    """
    points = on_grid(vectors, id_col, vector_col, steps, offset)
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(points, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, kept = model.n, np.array(model.sums, dtype=object), len(model.values)
    scaled = model.vectors / np.sqrt(model.values)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            bound = n * int(np.abs(x).max()) + int(np.abs(sums).max())
            away = x * n - sums.astype(np.int64) if bound < 2**63 else x.astype(object) * n - sums
            if bound < 2**63 and int(np.abs(away).max()) ** 2 * x.shape[1] >= 2**63:
                away = away.astype(object)
            squares = (away * away).sum(axis=1).tolist()
            deviation = pa.array([s if s < 2**63 else None for s in squares], pa.int64())
            out = (away.astype(float) / n) @ scaled
            rows = np.repeat(np.arange(len(x)), kept)
            columns = [
                batch.column(0).take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), n)),
                deviation.take(pa.array(rows)),
                pa.array(out.ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.array(np.full(len(rows), model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(apply, schema)
