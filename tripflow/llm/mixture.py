"""Mixing of documents so that every source gets its share of words, with as little repetition as possible.

Documents that belong to the same set of sources form a pattern. A flow routes
the words of the patterns to the quotas of the sources; each further copy of a
pattern costs more than the last one, so that nothing is repeated while unused
words would do. Inside a pattern a seeded order decides which documents are taken.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches
from tripflow.llm.words import SPACES, text_bytes

DRAW_BITS = 16


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text, as ASCII white space parts them."""
    data, offsets = text_bytes(texts)
    inside = ~SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    return np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])


def targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Share ``budget`` by weight; nobody gets more than ``most`` times its size, and the excess is shared again."""
    out, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(budget)
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > most * sizes[i]}
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def routed(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], most: int) -> list[int]:
    """Words taken from each pattern (its sources, its size) to fill the quotas of the sources at the least cost.

    A pattern can be used ``most`` times; the cost of a word is the number of
    times that it was taken before. So the flow is first made as large as single
    copies allow, then enlarged with second copies, and so on. An enlargement may
    move words that a pattern gives to one source over to another one.
    """
    given = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    holders: list[list[int]] = [[] for _ in quotas]
    for p, (sources, _) in enumerate(patterns):
        for s in sources:
            holders[s].append(p)
    short = list(quotas)
    room = [0] * len(patterns)
    for _ in range(most):
        room = [r + size for r, (_, size) in zip(room, patterns, strict=True)]
        for wanting in range(len(quotas)):
            while short[wanting] > 0:
                came: dict[int, tuple[int, int]] = {}  # source: the pattern that would leave it, and for whom
                seen, queue, end = set(), deque([wanting]), None
                while queue and end is None:
                    s = queue.popleft()
                    for p in holders[s]:
                        if p in seen:
                            continue
                        seen.add(p)
                        if room[p] > 0:
                            end = (p, s)
                            break
                        for other, words in given[p].items():
                            if words > 0 and other != wanting and other not in came:
                                came[other] = (p, s)
                                queue.append(other)
                if end is None:
                    break
                path = [end]
                while path[-1][1] != wanting:
                    path.append(came[path[-1][1]])
                amount = min(short[wanting], room[end[0]], *(given[p][left[1]] for left, (p, _) in zip(path, path[1:], strict=False)))
                given[end[0]][end[1]] += amount
                for left, (p, s) in zip(path, path[1:], strict=False):
                    given[p][left[1]] -= amount
                    given[p][s] += amount
                room[end[0]] -= amount
                short[wanting] -= amount
    return [sum(g.values()) for g in given]


def mixed(
    docs: DataFrame, members: str, size: str, weights: Sequence[float] = (3, 1, 2), epochs: float = 1.5, most: int = 2, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Add ``taken``, the words that the mix takes of every document, and describe the sources.

    ``members`` names an array column with the sources of a document, ``size`` its
    number of words. Sources in code-point order, null last, have the ``weights``
    in turn and share ``epochs`` times all words; see :func:`targets`. A document
    is taken whole 0 to ``most`` times, except for the last one of each pattern,
    of which only the words still missing are taken. One without sources is not
    taken. The same rows and seed always give the same mix.

    The second table has ``source``, ``source_size`` and ``target``. The driver
    gets one row per pattern, so sources must be the few that a mix names, not one
    per document.
    """
    named = F.to_json(F.array_sort(F.array_distinct(members)))
    listed = docs.withColumn("_pattern", F.coalesce(named, F.lit("[]")))
    listed = listed.withColumn("_draw", F.xxhash64(F.lit(seed), *[c for c in docs.columns])).checkpoint()
    spark = docs.sparkSession
    shelves = listed.groupBy("_pattern", F.shiftrightunsigned("_draw", 64 - DRAW_BITS).alias("_shelf")).agg(F.sum(size).alias("words")).checkpoint()
    found = shelves.groupBy("_pattern").agg(F.sum("words").alias("words")).select(F.from_json("_pattern", "array<string>").alias("sources"), "_pattern", "words").orderBy("_pattern").collect()

    sources = sorted({s for row in found for s in row["sources"]}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(sources)}
    sizes = [0] * len(sources)
    for row in found:
        for s in row["sources"]:
            sizes[number[s]] += row["words"]
    quota = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], epochs * sum(row["words"] for row in found if row["sources"]), most)
    used = routed([([number[s] for s in row["sources"]], row["words"]) for row in found], [round(q) for q in quota], most)

    # Whole copies of a pattern, and the words of one more copy that is not complete.
    plan = [(row["_pattern"], total // row["words"] if row["words"] else 0, total % row["words"] if row["words"] else 0) for row, total in zip(found, used, strict=True)]
    plan = spark.createDataFrame(plan, "_pattern string, _copies long, _rest long")
    before = F.sum("words").over(Window.partitionBy("_pattern").orderBy("_shelf").rowsBetween(Window.unboundedPreceding, -1))
    reached = shelves.withColumn("_before", F.coalesce(before, F.lit(0))).join(plan, "_pattern")
    last = reached.where("_before < _rest and _before + words >= _rest").select("_pattern", F.col("_shelf").alias("_last"), "_before")
    plan = plan.join(last, "_pattern", "left")

    placed = listed.withColumn("_shelf", F.shiftrightunsigned("_draw", 64 - DRAW_BITS)).join(plan, "_pattern")
    whole = placed.where("_last is null or _shelf <> _last").withColumn("taken", F.expr(f"`{size}` * (_copies + if(_shelf < _last, 1, 0))"))
    order = Window.partitionBy("_pattern").orderBy("_draw", size).rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.where("_shelf = _last").withColumn("_before", F.col("_before") + F.coalesce(F.sum(size).over(order), F.lit(0)))
    edge = edge.withColumn("taken", F.expr(f"`{size}` * _copies + greatest(0L, least(`{size}`, _rest - _before))"))
    described = spark.createDataFrame(list(zip(sources, sizes, quota, strict=True)), "source string, source_size long, target double")
    return whole.unionByName(edge).select(*docs.columns, "taken"), described


def document_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words a mix of the sources takes of every document.

    Returns ``id_col``, ``size`` (words of the text; null: 0), ``source_size`` and
    ``target`` of the document's source, and ``taken``. A null source is a source
    like the others.
    """

    def make():
        return lambda batch: {"id": batch.column(0), "text": word_counts(batch.column(1)), "source": batch.column(2)}

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"), F.col(source_col).cast("string"))
    sized = map_batches(rows, make, f"id {kind}, size long, source string")
    taken, sources = mixed(sized.withColumn("members", F.array("source")), "members", "size")
    joined = taken.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(F.col("id").alias(id_col), "size", "source_size", "target", "taken")
