"""Bring together all places where a passage recurs, so that each can be examined in one task.

Every window of ``window`` neighbouring tokens (bytes or words) has an anchor:
the token run inside it with the smallest hash. Equal windows have equal anchors
wherever they stand. Windows in a row that share an anchor form a piece. Pieces
whose anchor occurs once in the whole corpus cannot hold a recurring window and
stay where they are; the others travel to the bucket of their anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import slices
from tripflow.llm.words import BYTE_VALUES, SPACES, text_bytes, window_owner, windows, words_of

BUCKET_BITS = 10
FILTER_BITS = 28
BUCKET_PIECES = 20_000
PART_BYTES = 1_000_000  # text examined at once; the arrays for it take some 70 times as much memory
CHUNK_PIECES = 4_000
AFTER_ALL_IDS = 2**62


@dataclass(frozen=True)
class Unit:
    """What counts as a token, how many make a window, and how many of them an anchor spans."""

    words: bool
    window: int
    anchor: int


@dataclass(frozen=True)
class Tokens:
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def tokens_of(texts: pa.Array, unit: Unit) -> Tokens:
    if unit.words:
        words = words_of(texts)
        return Tokens(words.data, words.starts, words.ends, words.first, words.hashes)
    data, first = text_bytes(texts)
    at = np.arange(len(data))
    return Tokens(data, at, at + 1, first, BYTE_VALUES[data])


def _parts(text: np.ndarray, unit: Unit) -> Iterator[tuple[int, bytes]]:
    """Cut one text into parts of about ``PART_BYTES``, each with the number of tokens before it.

    Neighbours overlap, so that every window lies in one part and no more.
    """
    cuts = np.arange(0, len(text), PART_BYTES)
    if unit.words:
        inside = ~SPACES[text]
        inside[1:] &= SPACES[text[:-1]]
        starts = np.flatnonzero(inside)
        cuts = np.unique(np.searchsorted(starts, cuts))
        cuts = cuts[cuts < len(starts)]
    for first, following in zip(cuts.tolist(), [*cuts[1:].tolist(), len(text)], strict=True):
        end = following + unit.window - 1
        if unit.words:
            begin, end = starts[first], starts[end] if end < len(starts) else len(text)
        else:
            begin = first
        yield first, text[begin:end].tobytes()


def token_runs(batch: pa.RecordBatch, unit: Unit) -> Iterator[tuple[Tokens, pa.RecordBatch, int]]:
    """Tokens of few rows at a time, with these rows; of a long text in parts, with the number of tokens before.

    Column 0 holds the texts.
    """
    for rows in slices(batch, 0, PART_BYTES):
        data, _ = text_bytes(rows.column(0)) if rows.num_rows == 1 else ((), None)
        if len(data) > 2 * PART_BYTES:
            for before, part in _parts(data, unit):
                yield tokens_of(pa.array([part], pa.binary()), unit), rows, before
        else:
            yield tokens_of(rows.column(0), unit), rows, 0


@dataclass(frozen=True)
class Pieces:
    """Runs of windows with one anchor: its hash, the text's number, and the tokens from ``begin`` up to ``end``."""

    anchor: np.ndarray
    owner: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def pieces_of(tokens: Tokens, unit: Unit) -> Pieces:
    starts, owner = window_owner(tokens.first, unit.window)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Pieces(none.view(np.uint64), none, none, none)
    runs = windows(tokens.hashes, unit.anchor)
    place = np.uint64(0xFFFFFFFF)
    least = (runs & ~place) | np.arange(len(runs), dtype=np.uint64)
    width, span = 1, unit.window - unit.anchor + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    at = (least[starts] & place).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(new[1:], len(starts)) - 1
    return Pieces(runs[at[new]], owner[new], starts[new], starts[last] + unit.window)


def bucket(anchor: np.ndarray, bits: int = BUCKET_BITS) -> np.ndarray:
    return (anchor >> np.uint64(64 - bits)).astype(np.int64)


def recurring_filter(docs: DataFrame, unit: Unit) -> tuple[np.ndarray, int]:
    """A bitmap of fixed size with a bit set for every anchor that occurs twice or more in the texts.

    Other anchors can share a bit; they only cost time later. An anchor is sent at
    most twice for every run of rows, however often it occurs there. Also returns
    how many occurrences of recurring anchors were sent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _, _ in token_runs(batch, unit):
                anchors, counts = np.unique(pieces_of(tokens, unit).anchor, return_counts=True)
                anchors = np.repeat(anchors, np.minimum(counts, 2))
                border = np.searchsorted(bucket(anchors), np.arange((1 << BUCKET_BITS) + 1))
                rest = (anchors >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)
                used = np.flatnonzero(np.diff(border))
                yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([rest[border[b] : border[b + 1]].tobytes() for b in used], pa.binary())], ["bucket", "anchors"])

    def mark(table: pa.Table) -> pa.Table:
        seen = np.sort(np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column("anchors")]))
        bits = np.zeros(1 << (FILTER_BITS - BUCKET_BITS), bool)
        again = seen[1:][seen[1:] == seen[:-1]]
        bits[again >> np.uint32(32 - FILTER_BITS + BUCKET_BITS)] = True
        return pa.table({"bucket": table.column("bucket")[:1], "n": pa.array([len(again)]), "bits": pa.array([np.packbits(bits).tobytes()])})

    listed = docs.select("text").mapInArrow(run, "bucket int, anchors binary")
    out = np.zeros((1 << BUCKET_BITS, (1 << (FILTER_BITS - BUCKET_BITS)) // 8), np.uint8)
    total = 0
    for row in listed.groupBy("bucket").applyInArrow(mark, "bucket int, n long, bits binary").toLocalIterator():  # a bitmap of fixed size
        out[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
        total += row["n"]
    return out.ravel(), total


@dataclass(frozen=True)
class Gathered:
    """All pieces of some anchors: anchor, document id, tag of its text, first token in the document, and content."""

    anchor: np.ndarray
    doc: np.ndarray
    tag: np.ndarray
    at: np.ndarray
    content: list[bytes]


NUMBERS = {"anchor": np.uint32, "doc": np.int64, "tag": np.int16, "at": np.int32, "size": np.int32}


def packed(numbers: list[np.ndarray], text: np.ndarray) -> bytes:
    """Some pieces in little space: their ``NUMBERS``, first all lowest bytes of each kind and so on, then their text."""
    planes = [x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in numbers]
    return zstandard.ZstdCompressor(level=1).compress(b"".join([len(numbers[0]).to_bytes(4, "little"), *planes, text.tobytes()]))


def unpacked(data: bytes) -> Iterator[np.ndarray | bytes]:
    """The numbers and the text of :func:`packed`."""
    data = zstandard.ZstdDecompressor().decompress(data)
    count, at = int.from_bytes(data[:4], "little"), 4
    for kind in map(np.dtype, NUMBERS.values()):
        planes = np.frombuffer(data, np.uint8, count * kind.itemsize, at).reshape(kind.itemsize, count)
        yield np.ascontiguousarray(planes.T).view(kind).ravel()
        at += planes.size
    yield data[at:]


def covered_spans(docs: DataFrame, unit: Unit, examine: Callable[[Gathered], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Spans (doc, tag, spans) that ``examine`` finds covered, from ``docs`` (doc, tag, text).

    ``examine`` gets all pieces of some anchors and returns numbers of pieces with
    the first and last-plus-one token, counted from the piece's start. The number
    of buckets grows with the pieces that recur.
    """
    recurring, total = recurring_filter(docs, unit)
    bitmap = docs.sparkSession.sparkContext.broadcast(recurring)
    bits = max(BUCKET_BITS, (total // BUCKET_PIECES).bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, rows, before in token_runs(batch, unit):
                pieces = pieces_of(tokens, unit)
                bit = (pieces.anchor >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                chosen = np.flatnonzero((bitmap.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1)
                chosen = chosen[np.argsort(pieces.anchor[chosen], kind="stable")]
                if not len(chosen):
                    continue
                owner, begin = pieces.owner[chosen], pieces.begin[chosen]
                low = tokens.starts[begin]
                sizes = tokens.ends[pieces.end[chosen] - 1] - low
                ends = np.concatenate([[0], np.cumsum(sizes)])
                text = tokens.data[np.repeat(low - ends[:-1], sizes) + np.arange(ends[-1])]
                border = np.searchsorted(bucket(pieces.anchor[chosen], bits), np.arange((1 << bits) + 1))
                used = np.flatnonzero(np.diff(border))
                numbers = (
                    (pieces.anchor[chosen] >> np.uint64(22)).astype(np.uint32),
                    rows.column(1).to_numpy(zero_copy_only=False)[owner],
                    rows.column(2).to_numpy(zero_copy_only=False)[owner],
                    (begin - tokens.first[owner] + before).astype(np.int32),
                    sizes.astype(np.int32),
                )
                parts = [packed([x[border[b] : border[b + 1]] for x in numbers], text[ends[border[b]] : ends[border[b + 1]]]) for b in used]
                yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(parts, pa.binary())], ["bucket", "pieces"])

    def look(table: pa.Table) -> pa.Table:
        *numbers, texts = zip(*(unpacked(x.as_py()) for x in table.column("pieces")), strict=True)
        flat = {name: np.concatenate(x) for name, x in zip(NUMBERS, numbers, strict=True)}
        joined = memoryview(b"".join(texts))
        del texts
        ends = np.concatenate([[0], np.cumsum(flat["size"], dtype=np.int64)])
        order = np.argsort(flat["anchor"], kind="stable")
        anchors = flat["anchor"][order]
        borders = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(order)]])
        chunks = borders[np.unique(np.append(np.searchsorted(borders, np.arange(0, len(order), CHUNK_PIECES)), len(borders) - 1))]
        spans = []
        for first, last in pairwise(chunks.tolist()):
            own = order[first:last]
            content = [bytes(joined[a:b]) for a, b in zip(ends[own].tolist(), ends[own + 1].tolist(), strict=True)]
            piece, begin, end = examine(Gathered(*(flat[n][own] for n in ("anchor", "doc", "tag", "at")), content))
            spans.append((own[piece], begin, end))
        piece, begin, end = (np.concatenate(x) for x in zip(*spans, strict=True))
        at = flat["at"][piece]
        return pa.table({"doc": flat["doc"][piece], "tag": flat["tag"][piece], "begin": (at + begin).astype(np.int32), "end": (at + end).astype(np.int32)})

    sent = docs.select("text", "doc", "tag").mapInArrow(run, "bucket int, pieces binary")
    found = sent.groupBy("bucket").applyInArrow(look, "doc long, tag short, begin int, end int")
    return found.groupBy("doc", "tag").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))


def identified(docs: DataFrame, id_col: str, text_col: str, *carried: str) -> DataFrame:
    """``id``, ``doc``, ``tag`` and ``text`` of every row, and the ``carried`` columns.

    ``doc`` is the id; rows without one are documents of their own after all
    others, in an order that depends on their texts. The tag tells apart rows that
    share an id but not a text.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    unnamed = F.xxhash64(text).bitwiseAND(F.lit(AFTER_ALL_IDS - 1)) + F.lit(AFTER_ALL_IDS)
    tag = F.xxhash64(text).bitwiseAND(F.lit(0x7FFF)).cast("short")
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), unnamed).alias("doc"), tag.alias("tag"), text.alias("text"), *carried)


def merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite spans that overlap or touch."""
    if not len(begins):
        return begins, ends
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], begins[1:] > reach[:-1]]))
    return begins[new], reach[np.append(new[1:], len(begins)) - 1]


def first_places(gathered: Gathered) -> tuple[np.ndarray, np.ndarray]:
    """For every piece a number of its content, and for every content its first piece by document and place."""
    numbers: dict[tuple[int, bytes], int] = {}
    same = np.fromiter((numbers.setdefault(x, len(numbers)) for x in zip(gathered.anchor.tolist(), gathered.content, strict=True)), np.int64, len(gathered.content))
    order = np.lexsort((gathered.at, gathered.doc, same))
    return same, order[np.searchsorted(same[order], np.arange(len(numbers)))]

