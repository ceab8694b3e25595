"""Find benchmark items in training text, also after edits.

Rare word runs, spread over each item, are its seeds. Documents that hold a seed
of an item are aligned with it by the Smith-Waterman recurrence over words, and the
alignment score, as a share of the item's own, says how much of the item the
document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import slices
from tripflow.llm.words import text_bytes, windows, words_of

MATCH, MISMATCH, GAP = 2, -1, -1
SIEVE_BITS = 24
# Scripts written without spaces; their first letters are U+0E00 and later, of three bytes or more.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


@dataclass(frozen=True)
class Search:
    """``seed_words`` neighbouring words make a run.

    The rarest of each ``spread`` neighbouring runs of an item is a seed, so that
    ``seed_words + spread - 1`` unchanged words in a row always hold one.
    Alignments that reach ``least_share`` of an item's full score count as leaks.
    Items are searched in blocks of ``block_items``, which bounds what every task holds.
    """

    seed_words: int = 3
    spread: int = 3
    least_share: float = 0.5
    block_items: int = 20_000


def normal(texts: pa.Array) -> pa.Array:
    """Lower-case letters, marks and digits; everything else separates words, and so does each letter of a script without spaces."""
    texts = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " ")
    if (text_bytes(texts)[0] >= 0xE0).any():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return texts


@dataclass(frozen=True)
class Items:
    ids: np.ndarray
    words: list[np.ndarray]
    sizes: np.ndarray
    seeds: np.ndarray  # sorted
    item: np.ndarray
    offset: np.ndarray
    sieve: np.ndarray  # one bit for each value that the first bits of a seed can have
    short: dict[bytes, list[int]]  # items of fewer words than a run, by all their words


def prepared(ids: list[int], texts: list[str], search: Search) -> Items:
    """Some benchmark items with their seeds. A run is as rare as its words are in these items."""
    words = words_of(normal(pa.array(texts, pa.string())))
    own = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    _, word, count = np.unique(words.hashes, return_inverse=True, return_counts=True)
    common = np.log(count)[word]
    seeds, item, offset, short = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], {}
    for n, hashes in enumerate(own):
        runs = windows(hashes, search.seed_words)
        if not len(runs):
            if len(hashes):
                short.setdefault(hashes.tobytes(), []).append(n)
            continue
        at = np.arange(len(runs))
        if len(runs) > search.spread:
            ease = sliding_window_view(common[words.first[n] : words.first[n + 1]], search.seed_words).sum(axis=1)
            near = sliding_window_view(ease, search.spread)
            at = np.unique(near.argmin(axis=1) + at[: len(near)])
        seeds.append(runs[at])
        item.append(np.full(len(at), n))
        offset.append(at)
    seeds, item, offset = (np.concatenate(x) for x in (seeds, item, offset))
    order = np.argsort(seeds, kind="stable")
    bits = np.zeros(1 << SIEVE_BITS, bool)
    bits[seeds >> np.uint64(64 - SIEVE_BITS)] = True
    return Items(np.array(ids), own, words.counts(), seeds[order], item[order], offset[order], np.packbits(bits), short)


def seed_places(runs: np.ndarray, items: Items) -> np.ndarray:
    """Places of the runs whose first bits are those of a seed."""
    bit = runs >> np.uint64(64 - SIEVE_BITS)
    return np.flatnonzero(items.sieve[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8) & 128)


def entries(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``low`` up to ``high``, one range after another."""
    sizes = high - low
    return np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and the end of it in ``text``."""
    best, where = 0, 0
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1) * -GAP
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, where = int(row[top]), top
    return best, where


def leaks_in(words: np.ndarray, items: Items, search: Search) -> Iterator[tuple[int, float, int]]:
    """(item number, share of its score, end of the alignment) for each item that a text holds."""
    runs = windows(words, search.seed_words)
    if not len(runs):
        for number in items.short.get(words.tobytes(), []):
            yield number, 1.0, len(words)
        return
    places = seed_places(runs, items)
    low, high = (np.searchsorted(items.seeds, runs[places], side) for side in ("left", "right"))
    entry = entries(low, high)
    if not len(entry):
        return
    item, start = items.item[entry], np.repeat(places, high - low) - items.offset[entry]
    order = np.lexsort((start, item))
    item, start = item[order], start[order]
    length = items.sizes[item]
    new = np.flatnonzero(np.concatenate([[True], (item[1:] != item[:-1]) | (start[1:] - start[:-1] > length[1:] // 2 + 2)]))
    best: dict[int, tuple[float, int]] = {}
    for a, b in zip(new, np.append(new[1:], len(item)), strict=True):
        own = items.words[item[a]]
        slack = len(own) // 2 + 2
        begin = max(0, int(start[a]) - slack)
        region = words[begin : int(start[b - 1]) + len(own) + slack]
        present = set(region.tolist())
        if sum(word in present for word in own.tolist()) < search.least_share * len(own):  # even if all of these words matched, the score would be too low
            continue
        score, end = align(own, region)
        share = score / (MATCH * len(own))
        if share >= search.least_share and share > best.get(item[a], (0, 0))[0]:
            best[item[a]] = share, begin + end
    for number, (share, end) in best.items():
        yield number, share, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, search: Search = Search(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``id_col``, item_id, share, end_word) for each document and benchmark item found in it.

    Null or empty texts and items match nothing. An item of fewer words than a run
    is found where it is the whole document, since a word like "Paris" inside a
    text is no copy. Repeated rows give repeated results. Other columns are not
    carried along.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    names = [id_col, "item_id", "share", "end_word"]
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))

    def block_leaks(items: Items) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, 1):
                    words = words_of(normal(batch.column(1)))
                    known = shared.value
                    found = [(row, *leak) for row in range(batch.num_rows) for leak in leaks_in(words.hashes[words.first[row] : words.first[row + 1]], known, search)]
                    at = pa.array([f[0] for f in found], pa.int64())
                    columns = batch.column(0).take(at), pa.array([known.ids[f[1]] for f in found]), pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.int64())
                    yield pa.RecordBatch.from_arrays([columns[0], columns[1].cast(pa.int64()) if len(found) else pa.array([], pa.int64()), *columns[2:]], names)

        return rows.mapInArrow(run, f"`{id_col}` {kind}, item_id long, share double, end_word long")

    found, block = None, []
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).orderBy("item_id", "text")
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == search.block_items:
            part, block = block_leaks(prepared(*map(list, zip(*block, strict=True)), search)), []
            found = part if found is None else found.unionByName(part)
    if block or found is None:
        part = block_leaks(prepared([r[0] for r in block], [r[1] for r in block], search)) if block else rows.where("false").selectExpr(f"`{id_col}`", "0L item_id", "0D share", "0L end_word")
        found = part if found is None else found.unionByName(part)
    return found.withColumn("item_id", F.col("item_id").cast(item_kind))


def without_leaks(docs: DataFrame, benchmark: DataFrame, search: Search = Search(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without an id stay."""
    return docs.join(find_leaks(docs, benchmark, search, id_col, text_col).select(id_col).distinct(), id_col, "left_anti")
