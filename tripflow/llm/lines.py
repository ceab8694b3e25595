"""Quality rules for documents, with the lines that too many documents of one host share."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches
from tripflow.llm.words import mixed, window_owner, windows, words_of

SYMBOLS = "#*$%&|<>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(texts: pa.Array, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Per text the number of words, and of those in word runs that the text holds twice or more."""
    words = words_of(texts)
    starts, owner = window_owner(words.first, size)
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    if len(starts):
        runs = mixed(windows(words.hashes, size)[starts] + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, number, counts = np.unique(runs, return_inverse=True, return_counts=True)
        twice = starts[counts[number] > 1]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + size, -1)
    totals = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return words.counts(), totals[words.first[1:]] - totals[words.first[:-1]]


def line_facts(text: str) -> tuple[int, dict[int, int]]:
    """How many lines equal an earlier one, and the number of words under each normalised line's hash."""
    seen: set[bytes] = set()
    repeated, words = 0, Counter()
    for line in text.encode().split(b"\n"):
        own = line.lower().split()
        if own:
            repeated += line in seen
            seen.add(line)
            words[xxhash.xxh3_64_intdigest(b" ".join(own)) - 2**63] += len(own)
    return repeated, words


def judged(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    most_documents: int = 3,
    most_share: float = 0.05,
    least_left: float = 0.5,
) -> DataFrame:
    """Counts and verdicts for every row.

    A document fails the base rules with fewer than 50 words, or with over half
    of its words in repeated three-word runs. A line (in any case and spacing)
    is common if over ``most_share`` of a host's documents hold it, and more than
    ``most_documents``, so that chance repeats on a small host do not count;
    equal texts are one document here, and empty ones none. A common line is
    removed from all documents of the host but the one with the smallest id. A
    document is ``kept`` if it passes the base rules and at least ``least_left``
    of its words remain. Null texts are empty; rows without a host form one host.
    Other columns are not carried.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        def work(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n_words, n_repeat = repeated_words(batch.column(1))
            facts = [line_facts(t) for t in texts]
            return {
                "id": batch.column(0), "host": batch.column(2), "content": [xxhash.xxh3_64_intdigest(t.encode()) - 2**63 for t in texts], "n_words": n_words,
                "word_chars": [len(t) - sum(map(t.count, " \t\n\v\f\r")) for t in texts],
                "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
                "n_dup_lines": [f[0] for f in facts], "n_repeat_words": n_repeat,
                "lines": [list(f[1]) for f in facts], "sizes": [list(f[1].values()) for f in facts],
            }

        return work

    source = docs.select(F.col(id_col), F.col(text_col).cast("string"), F.coalesce(F.col(host_col).cast("string"), F.lit("")))
    facts = map_batches(source, make, f"id {kind}, host string, content long, {COUNTS}, lines array<long>, sizes array<long>")
    facts = facts.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    lines = facts.select("row", "id", "host", "content", F.explode(F.arrays_zip("lines", "sizes")).alias("l")).select("row", "id", "host", "content", "l.lines", "l.sizes")
    hosts = facts.where("size(lines) > 0").groupBy("host").agg(F.count_distinct("content").alias("documents"))
    held = lines.groupBy("host", "lines").agg(F.count_distinct("content").alias("n"), F.min("id").alias("first")).where(F.col("n") > most_documents)
    common = held.join(hosts, "host").where(F.col("n") > most_share * F.col("documents")).select("host", "lines", "first")
    removed = lines.join(common, ["host", "lines"]).where(~F.col("id").eqNullSafe(F.col("first"))).groupBy("row").agg(F.sum("sizes").alias("removed"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    found = facts.drop("lines", "sizes").join(removed, "row", "left").withColumn("base_failed", failed)
    return found.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (left >= least_left * F.col("n_words"))).alias("kept"), left.alias("n_words_left"),
    )
