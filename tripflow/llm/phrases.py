"""Removal of repeated phrases, located by automata of all phrases that recur.

Windows of words that occur more than once are confirmed per bucket of the
corpus, compiled into one Aho-Corasick automaton for each bucket, and every text
piece of the bucket is streamed through it to find each occurrence.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches
from tripflow.llm.passages import Gathered, Unit, covered_spans, first_places, identified, merged

ANCHOR_WORDS = 6


def spelled(words: list[bytes]) -> str:
    """Words as one string that an automaton can match at word borders only."""
    return " " + b" ".join(words).decode("latin-1") + " "


def repeated_words(gathered: Gathered, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of pieces, in words, that repeat a phrase which starts earlier in the corpus."""
    same, firsts = first_places(gathered)
    words = [gathered.content[i].split() for i in firsts]
    place = list(zip(gathered.doc[firsts].tolist(), gathered.at[firsts].tolist(), strict=True))
    # All but the first piece with some content repeat it whole.
    later = np.flatnonzero(firsts[same] != np.arange(len(same)))
    lengths = np.array([len(w) for w in words], np.int64)
    out = [(later, np.zeros(len(later), np.int64), lengths[same[later]])]

    # The first pieces can share phrases with others of the same anchor.
    _, group, alike = np.unique(gathered.anchor[firsts], return_inverse=True, return_counts=True)
    several = np.flatnonzero(alike[group] > 1).tolist()
    earliest: dict[str, tuple[int, int]] = {}
    recurring: set[str] = set()
    for n in several:
        doc, at = place[n]
        for offset in range(len(words[n]) - size + 1):
            phrase = spelled(words[n][offset : offset + size])
            if phrase in earliest:
                recurring.add(phrase)
                earliest[phrase] = min(earliest[phrase], (doc, at + offset))
            else:
                earliest[phrase] = (doc, at + offset)
    if recurring:
        finder = ahocorasick.Automaton()
        for phrase in recurring:
            finder.add_word(phrase, (len(phrase), earliest[phrase]))
        finder.make_automaton()
        found = []
        for n in several:
            doc, at = place[n]
            text = spelled(words[n])
            number = {}
            start = 0
            for offset, word in enumerate(words[n]):
                number[start] = offset
                start += len(word) + 1
            for end, (length, first) in finder.iter(text):
                offset = number[end - length + 1]
                if first < (doc, at + offset):
                    found.append((firsts[n], offset, offset + size))
        if found:
            out.append(tuple(np.array(found, np.int64).T))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def without_repeated_phrases(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20) -> DataFrame:
    """Remove every word inside a run of ``size`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same
    document. Returns ``id_col``, ``begins`` and ``ends`` (the removed word
    ranges, in order), ``n_words`` and ``kept`` (the other words, joined by one
    space), one row per input row. Words are what ASCII white space separates.
    Ids are whole numbers; rows without one come after all others. Null texts have no
    words. Rows that share an id are read as one document each, at the same place.
    """
    unit = Unit(words=True, window=size, anchor=min(ANCHOR_WORDS, size))
    rows = identified(docs, id_col, text_col)
    found = covered_spans(rows, unit, lambda gathered: repeated_words(gathered, size))
    joined = rows.join(found, ["doc", "tag"], "left").select("id", "text", "begins", "ends")
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            cuts, kept, sizes = [], [], []
            for text, begins, ends in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                words = text.as_py().encode().split()
                spans = merged(np.array(begins.as_py() or [], np.int64), np.array(ends.as_py() or [], np.int64))
                borders = [0, *np.column_stack(spans).ravel().tolist(), len(words)]
                cuts.append(spans)
                sizes.append(len(words))
                kept.append(b" ".join(w for a, b in zip(borders[::2], borders[1::2], strict=True) for w in words[a:b]).decode())
            return {"id": batch.column(0), "begins": [c[0] for c in cuts], "ends": [c[1] for c in cuts], "n_words": sizes, "kept": kept}

        return work

    return map_batches(joined, make, f"`{id_col}` {kind}, begins array<long>, ends array<long>, n_words long, kept string")


def phrase_digest(docs: DataFrame) -> DataFrame:
    """Per document how many words repeated phrases take up, and a digest of the words that remain."""
    removed = F.expr("aggregate(zip_with(ends, begins, (e, b) -> e - b), 0L, (total, n) -> total + n)")
    return without_repeated_phrases(docs).select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
