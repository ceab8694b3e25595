"""Removal of repeated text by an enhanced suffix array.

The pieces of text around each recurring anchor are sorted by their suffixes.
A scan of the common-prefix lengths with a stack yields the intervals of suffixes
that share a prefix; those whose occurrences are preceded by different bytes are
maximal repeats, each with all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches
from tripflow.llm.passages import Gathered, Unit, covered_spans, first_places, identified, merged

ANCHOR_BYTES = 20
SUFFIXES = 30_000  # sorted at once


def suffix_array(texts: list[bytes], starts: list[tuple[int, int]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes (text, offset) and the length each shares with the one before; no text is longer than ``width``."""
    joined = np.frombuffer(b"".join(t.ljust(width, b"\xff") for t in texts) + b"\xff" * width, np.uint8) + np.uint8(1)  # 0 ends a text
    sizes = np.array([len(t) for t in texts])
    at = np.array(starts)
    rows = np.lib.stride_tricks.sliding_window_view(joined, width)[at[:, 0] * width + at[:, 1]]
    rows = np.where(np.arange(width) < (sizes[at[:, 0]] - at[:, 1])[:, None], rows, np.uint8(0))
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{width}").ravel(), kind="stable")
    rows = rows[order]
    differs = np.ones((len(rows), width + 1), bool)
    differs[1:, :width] = (rows[1:] != rows[:-1]) | (rows[1:] == 0)
    shared = differs.argmax(axis=1)
    shared[0] = 0
    return order, shared


def suffix_groups(texts: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """All suffixes (text, offset) of ``least`` bytes or more, in groups of limited size.

    Suffixes that share their first ``least`` bytes are in one group, so no repeat
    is split.
    """
    every = [(n, offset) for n, text in enumerate(texts) for offset in range(len(text) - least + 1)]
    count = len(every) // SUFFIXES + 1
    if count == 1:
        return [every]
    groups: list[list[tuple[int, int]]] = [[] for _ in range(count)]
    for n, offset in every:
        groups[hash(texts[n][offset : offset + least]) % count].append((n, offset))
    return [g for g in groups if g]


def maximal_repeats(shared: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each maximal repeat of at least ``least`` bytes, as a range of the suffix array.

    ``before`` has the byte that precedes each suffix, or a number under zero
    that no other suffix has where its text begins.
    """
    lengths, left = np.append(shared, 0).tolist(), before.tolist()
    stack: list[list[int]] = []  # length, first suffix, and a byte that precedes all suffixes so far, or None if they differ
    for i in np.flatnonzero((np.append(shared, 0) >= least) | (np.append(0, shared) >= least)).tolist():
        length = lengths[i] if lengths[i] >= least else 0
        first, byte = i - 1, left[i - 1]
        while stack and stack[-1][0] > length:
            depth, first, own = stack.pop()
            byte = own if own == byte else None
            if byte is None:
                yield depth, first, i - 1
        if length:
            if stack and stack[-1][0] == length:
                stack[-1][2] = byte if stack[-1][2] == byte else None
            else:
                stack.append([length, first, byte])


def repeated_bytes(gathered: Gathered, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of pieces that repeat text of a document with a smaller id."""
    same, firsts = first_places(gathered)
    texts = [gathered.content[i] for i in firsts]
    lowest = gathered.doc[firsts]
    # Where all pieces of an anchor are alike, the whole piece is the repeat, and no suffix but the first is preceded by different bytes.
    _, group, alike = np.unique(gathered.anchor[firsts], return_inverse=True, return_counts=True)
    several = np.flatnonzero(alike[group] > 1)
    spans = [(np.flatnonzero(gathered.doc > lowest[same]), None, None)]
    whole = spans[0][0]
    sizes = np.array([len(x) for x in gathered.content], np.int64)
    out = [(whole, np.zeros(len(whole), np.int64), sizes[whole])]
    if len(several):
        own = [texts[i] for i in several]
        width = max(map(len, own))
        for starts in suffix_groups(own, least):
            order, shared = suffix_array(own, starts, width)
            at = np.array(starts)[order]
            before = np.array([own[n][offset - 1] if offset else -1 - n for n, offset in at.tolist()])
            docs = lowest[several][at[:, 0]]
            for length, first, last in maximal_repeats(shared, before, least):
                members = docs[first : last + 1]
                later = first + np.flatnonzero(members > members.min())
                out.append((firsts[several[at[later, 0]]], at[later, 1], at[later, 1] + length))
        # Other pieces of the same document with the same content repeat what its first one repeats.
        piece, begin, end = (np.concatenate(x) for x in zip(*out[1:], strict=True)) if len(out) > 1 else (np.zeros(0, np.int64),) * 3
        twins = np.flatnonzero((gathered.doc == lowest[same]) & (firsts[same] != np.arange(len(same))))
        order = np.argsort(same[piece], kind="stable")
        low, high = np.searchsorted(same[piece][order], same[twins]), np.searchsorted(same[piece][order], same[twins], "right")
        copied = order[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())]
        out.append((np.repeat(twins, high - low), begin[copied], end[copied]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 50, carried: str | None = None) -> DataFrame:
    """Remove every byte that lies in a string of ``least`` bytes which a document with a smaller id also has.

    Returns ``id_col``, ``begins`` and ``ends`` (the removed byte ranges, in
    order), ``n_bytes`` and ``kept`` (binary, as a cut can split a character),
    one row per input row, and the column ``carried`` if one is named. Ids are
    whole numbers under 2**62. Rows with the same id do not count as repeats of
    each other; rows without an id are documents of their own after all others,
    except that equal ones count as one. Null texts are empty.
    """
    unit = Unit(words=False, window=least, anchor=min(ANCHOR_BYTES, least))
    others = [carried] if carried else []
    found = covered_spans(identified(docs, id_col, text_col), unit, lambda gathered: repeated_bytes(gathered, least))
    joined = identified(docs, id_col, text_col, *others).join(found, ["doc", "tag"], "left").select("id", "text", "begins", "ends", *others)
    kind = docs.schema[id_col].dataType.simpleString()
    own = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in others)

    def make():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            cuts, kept, sizes = [], [], []
            for text, begins, ends in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                data = text.as_py().encode()
                spans = merged(np.array(begins.as_py() or [], np.int64), np.array(ends.as_py() or [], np.int64))
                borders = [0, *np.column_stack(spans).ravel().tolist(), len(data)]
                cuts.append(spans)
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
            return {"id": batch.column(0), "begins": [c[0] for c in cuts], "ends": [c[1] for c in cuts], "n_bytes": sizes, "kept": kept} | {c: batch.column(4) for c in others}

        return work

    return map_batches(joined, make, f"`{id_col}` {kind}, begins array<long>, ends array<long>, n_bytes long, kept binary{own}")


def removal_digest(docs: DataFrame) -> DataFrame:
    """Per document how many bytes and runs repeated text takes up, and a digest of what remains."""
    removed = F.expr("aggregate(zip_with(ends, begins, (e, b) -> e - b), 0L, (total, n) -> total + n)")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("begins").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
