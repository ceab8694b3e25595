"""Grouping of spelling variants with an index of grams of variable length.

Every position of a word begins a gram: the shortest one that few words share, up
to a limit. Which gram it is depends on its own characters only, so one changed
character leaves all grams alike that do not cover it. The largest number of grams
that cover one position of a word is how many a single edit can affect; of the
word's rarest grams, one more than that is enough to meet every word near it.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import slices

RUN = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 5
SHORTEST, LONGEST = 2, 5  # with longer grams, an edit could affect all grams of a word of five letters
BEGIN, END = "^", "$"
DICTIONARY = 200_000
CUT_ONE_IN = 97


def word_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words of at least five letters that occur ``least`` times or more in the whole texts.

    Words are runs of Latin letters in which A-Z count as a-z. Documents have typing
    slips: one in 97 pairs of document and word loses a letter, chosen by a
    checksum of both. Null texts have no words; a null id counts as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1):
                total: Counter[str] = Counter()
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    lower = (text.as_py() or "").encode().lower().decode()  # bytes change A-Z only
                    start = zlib.crc32(f"{doc}:".encode())
                    for word, n in Counter(map(re.Match.group, RUN.finditer(lower))).items():
                        if len(word) >= LEAST_LETTERS:
                            checksum = zlib.crc32(word.encode(), start)
                            if not checksum % CUT_ONE_IN:
                                at = checksum % len(word)
                                word = word[:at] + word[at + 1 :]
                            total[word] += n
                yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("string"))
    counted = rows.mapInArrow(run, "word string, n long").where(F.char_length("word") >= LEAST_LETTERS)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_grams(words: DataFrame, least: int, most_entries: int = DICTIONARY) -> dict[str, int]:
    """Grams that begin at more than ``least`` places of the words, with that number.

    For large vocabularies the limit rises, so that the dictionary has no more
    than ``most_entries`` grams. That makes some lists longer, and loses nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(g for w in batch.column(0).to_pylist() for g in _all_grams(f"{BEGIN}{w}{END}"))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["gram", "n"])

    places = words.agg(F.sum((F.char_length("word") + 1) * (LONGEST - SHORTEST + 1))).first()[0] or 0
    grams = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in grams.where(F.col("n") > max(least, places // most_entries)).collect()}


def _all_grams(text: str) -> Iterator[str]:
    for start in range(len(text) - 1):
        for end in range(start + SHORTEST, min(start + LONGEST, len(text)) + 1):
            yield text[start:end]


def index_keys(word: str, frequent: dict[str, int]) -> set[str]:
    """Keys of a word, of which any word near it has one too.

    A gram that an edit leaves alone lies on one side of it. All that precedes the
    gram is then alike in both words, or all that follows it; so the word up to
    the gram's end, or from its start on, makes a narrower key than the gram.
    """
    text = f"{BEGIN}{word}{END}"
    grams = []
    for start in range(len(text) - 1):
        end = min(start + SHORTEST, len(text))
        while end < min(start + LONGEST, len(text)) and text[start:end] in frequent:
            end += 1
        grams.append((frequent.get(text[start:end], 0), text[start:end], start, end))
    affected = max(sum(start <= place < end for _, _, start, end in grams) for place in range(1, len(text) - 1))
    keys = set()
    for _, _, start, end in sorted(grams)[: affected + 1]:
        if end < len(text):
            keys.add(text[:end])
        if start > 0:
            keys.add(text[start:])
    return keys


def near_words(words: DataFrame, least: int = 50) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for all pairs, both ways round, that one inserted, deleted or replaced letter parts."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = [(key, i) for i, word in enumerate(batch.column(0).to_pylist()) for key in index_keys(word, frequent.value)]
            rows = pa.array([i for _, i in listed], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in listed], pa.string()), batch.column(0).take(rows), batch.column(1).take(rows)], ["key", "word", "n"])

    lists = words.select("word", "n").mapInArrow(run, "key string, word string, n long").checkpoint()
    other = lists.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    close = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = lists.join(other, "key").where(close).select("word", "n", "other", "other_n").distinct()
    both = F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends. Each round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        beyond = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = reached.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return reached


def variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of a table of distinct words (``word``, ``n``).

    Near words differ by one inserted, deleted or replaced letter. ``form`` is the
    most frequent near word (of equals, the first by code points) if it occurs at
    least twice as often, else null; ``form_n`` is its ``n``, ``n_near`` the number
    of near words, and ``root`` the word at the end of the chain of forms. Words
    have at least five letters.
    """
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("usual", -F.col("best.n") >= 2 * F.col("n"))
    known = joined.select(
        "word",
        F.when(F.col("usual"), F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("usual"), -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Usual form and root of every frequent word of the documents; see :func:`word_table` and :func:`variants`."""
    return variants(word_table(docs))
