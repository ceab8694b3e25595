"""Similarity join of documents by their word shingles, exact at any size.

Equal shingle sets are one node. A node's rarest shingles show which nodes could
reach the similarity at all; nodes that share one form a neighbourhood. Inside
each neighbourhood a T-occurrence search finds the real links: short inverted
lists are merged, and long ones are only probed for the few documents that the
short ones leave.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import slices
from tripflow.llm.words import BASE, mixed, window_owner, windows, words_of
from tripflow.operators.components import connected_components

SKETCH_BITS = 20
SKETCH_PARTS = 64
BLOCK_SHINGLES = 6_000_000
MEMBER_BITS = 26
RUN = 4
SMALL_SET = 40


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles; a text with fewer words has its whole sequence as one."""
    words = words_of(texts, lower=True)
    starts, owner = window_owner(words.first, size)
    hashes = windows(words.hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    border = np.searchsorted(owner, np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(border[:-1], border[1:], strict=True)]
    for text in np.flatnonzero((words.counts() > 0) & (words.counts() < size)):
        own = words.hashes[words.first[text] : words.first[text + 1]]
        sets[text] = mixed(windows(own, len(own)) + np.uint64(len(own)))
    return sets


def set_node(shingles: np.ndarray) -> int:
    """A number for a shingle set, the same for equal sets."""
    whole = np.bitwise_xor.reduce(mixed(shingles), keepdims=True) + shingles.sum(keepdims=True) * np.uint64(BASE)
    return int(mixed(whole + np.uint64(len(shingles))).view(np.int64)[0])


def needed(size: int, percent: int) -> int:
    """The least overlap that a set of this size must have with any set it links to."""
    return -(-percent * size // 100)


def rarest(shingles: np.ndarray, commonness: np.ndarray, percent: int) -> np.ndarray:
    """As many of the rarest shingles as any linked set must share one of; ``commonness`` gives a fixed rarity order."""
    level = commonness[shingles >> np.uint64(64 - SKETCH_BITS)].astype(np.uint64)
    keys = (level << np.uint64(58)) | (shingles >> np.uint64(6))
    count = len(keys) - needed(len(keys), percent) + 1
    return np.partition(keys, count - 1)[:count] if count < len(keys) else keys


def rarest_runs(shingles: np.ndarray, commonness: np.ndarray, percent: int) -> np.ndarray:
    """Like ``rarest``, of runs of four shingles that follow one another in hash order.

    Documents that merely share a passage hardly ever share such a run. A
    shingle that only one of two linked sets has breaks at most four runs of
    either, which leaves enough runs in common if the sets are not small; small
    ones use single shingles. The two ranges overlap by as much as the sizes of
    linked sets can differ.
    """
    spoilt = max(RUN * (100 - percent) / 100, (RUN - 1) * (100 / percent - 1))
    if spoilt > 0.85:
        return rarest(shingles, commonness, percent)
    keys = [rarest(shingles, commonness, percent)] if len(shingles) * percent <= SMALL_SET * 100 else []
    if len(shingles) > SMALL_SET:
        level = commonness[shingles >> np.uint64(64 - SKETCH_BITS)]
        level = np.lib.stride_tricks.sliding_window_view(level, RUN).max(axis=1).astype(np.uint64)
        runs = (level << np.uint64(58)) | (windows(shingles, RUN) >> np.uint64(6))
        count = int(spoilt * len(shingles)) + 2
        keys.append(np.partition(runs, count - 1)[:count] if count < len(runs) else runs)
    return np.concatenate(keys)


def describe(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """For every row its set size and node; and per task, counts of all shingles by their first bits."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SKETCH_BITS, np.uint32)
        ids = None
        for whole in batches:
            for batch in slices(whole, 1):
                sets = shingle_sets(batch.column(1), size)
                ids = batch.column(0)
                np.add.at(seen, np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS), 1)
                nodes = pa.array([set_node(s) if len(s) else None for s in sets], pa.int64())
                nothing = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
                yield pa.RecordBatch.from_arrays([ids, pa.array([len(s) for s in sets], pa.int64()), nodes, *nothing], names)
        if ids is not None:
            parts = np.split(seen, SKETCH_PARTS)
            nothing = pa.nulls(SKETCH_PARTS, ids.type), pa.nulls(SKETCH_PARTS, pa.int64()), pa.nulls(SKETCH_PARTS, pa.int64())
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([np.minimum(p, 65535).astype(np.uint16).tobytes() for p in parts])], names)

    names = [id_col, "n_shingles", "node", "part", "counts"]
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, f"`{id_col}` {kind}, n_shingles long, node long, part int, counts binary")


def commonness(described: DataFrame) -> np.ndarray:
    """A level from 0 to 63 for the first bits of a shingle: 0 unless far more of them occur than on average."""

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << SKETCH_BITS) // SKETCH_PARTS, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_py(), np.uint16)
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()])})

    sums = described.where("part is not null").select("part", "counts").groupBy("part").applyInArrow(add, "part int, counts binary")
    total = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), np.int64)
    for row in sums.collect():  # a fixed number of rows of fixed size
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    usual = total.mean() + 6 * np.sqrt(total.mean()) + 1
    return np.clip(np.ceil(np.log2(np.maximum(total.ravel() / usual, 1)) * 2), 0, 63).astype(np.uint8)


def possible_links(
    docs: DataFrame, text_col: str, levels: np.ndarray, size: int, percent: int, sign: Callable = rarest, members: np.ndarray | None = None
) -> DataFrame:
    """Pairs of nodes that tie together all nodes which share a key and have sizes that allow a link; pairs can repeat.

    ``sign`` gives the keys of a shingle set, one of which any two linked sets
    share. With a bitmap of ``members``, other nodes are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((levels, members))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[int] = set()
        levels, members = shared.value
        for whole in batches:
            for batch in slices(whole, 0):
                keys, nodes, sizes = [], [], []
                for shingles in shingle_sets(batch.column(0), size):
                    node = set_node(shingles) if len(shingles) else None
                    if node is None or node in told or not (members is None or is_marked(members, node)):
                        continue
                    told.add(node)
                    keys.append(sign(shingles, levels, percent))
                    nodes.append(node)
                    sizes.append(len(shingles))
                if keys:
                    lengths = [len(k) for k in keys]
                    columns = np.concatenate(keys).view(np.int64), np.repeat(np.array(nodes, np.int64), lengths), np.repeat(np.array(sizes, np.int32), lengths)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "node", "size"])

    listed = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "shingle long, node long, size int")
    # Sorted by size, the nodes of a key fall into runs without a gap too wide for a link; each is tied to the first of its run.
    order = "over (partition by shingle order by size, node)"
    until = "over (partition by shingle order by size, node rows between unbounded preceding and current row)"
    gap = f"coalesce(100L * lag(size) {order} < {percent}L * size, true)"
    runs = listed.selectExpr("shingle", "node", "size", f"if({gap}, node, null) as head")
    return runs.selectExpr("node as a", f"last_value(head) ignore nulls {until} as b").where("a <> b")


class Lists:
    """Inverted lists of the shingles of some documents, and the search for documents with a required overlap."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        self.shingles, ids = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        self.keys = np.sort(ids * len(sets) + owner)  # by list, then by document
        self.docs = self.keys % len(sets)
        self.first = np.searchsorted(self.keys, np.arange(len(self.shingles) + 1) * len(sets))

    def search(self, shingles: np.ndarray, percent: int, skip: np.ndarray) -> np.ndarray:
        """Documents, none that ``skip`` marks, whose similarity with the given set reaches the percentage."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        lists = at[self.shingles[at] == shingles]
        lengths = self.first[lists + 1] - self.first[lists]
        least = needed(len(shingles), percent)
        if len(lists) < least:
            return np.zeros(0, np.int64)
        lists, lengths = lists[order := np.argsort(lengths, kind="stable")], lengths[order]
        # The longer the longest list, the fewer lists are set aside to be probed; at least one must be merged.
        aside = min(int(least / (0.02 * np.log2(lengths[-1] + 1) + 1)), least - 1)
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        lengths = lengths[: len(short)]
        ends = np.cumsum(lengths)
        merged = self.docs[np.repeat(self.first[short] - ends + lengths, lengths) + np.arange(ends[-1])]
        overlap = np.bincount(merged, minlength=len(self.sizes))
        found = np.flatnonzero((overlap >= least - aside) & ~skip)
        found = found[(100 * self.sizes[found] >= percent * len(shingles)) & (100 * len(shingles) >= percent * self.sizes[found])]
        if not len(found):
            return found
        probes = (long * len(self.sizes))[:, None] + found
        hits = self.keys[np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)] == probes
        total = overlap[found] + hits.sum(axis=0)
        return found[100 * total >= percent * (len(shingles) + self.sizes[found] - total)]


def search_links(sets: list[np.ndarray], is_query: np.ndarray, is_listed: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever the similarity connects, between queries and listed documents.

    A document already joined to the query's group, directly or through others, is not compared again.
    """
    listed = np.flatnonzero(is_listed)
    lists = Lists([sets[i] for i in listed])
    group = np.arange(len(sets))
    links = []
    for query in np.flatnonzero(is_query):
        for other in listed[lists.search(sets[query], percent, group[listed] == group[query])]:
            if group[other] != group[query]:
                links.append((int(query), int(other)))
                group[group == group[other]] = group[query]
    return links


def is_marked(bits: np.ndarray, node: int) -> bool:
    bit = (node & (2**64 - 1)) >> (64 - MEMBER_BITS)
    return bool(bits[bit >> 3] >> (7 - (bit & 7)) & 1)


def member_bits(members: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit for each node; others can share a bit."""
    part_bits = 10

    def mark(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << (MEMBER_BITS - part_bits), bool)
        bits[(table.column("node").to_numpy().view(np.uint64) >> np.uint64(64 - MEMBER_BITS)) & np.uint64(len(bits) - 1)] = True
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits).tobytes()])})

    out = np.zeros((1 << part_bits, (1 << (MEMBER_BITS - part_bits)) // 8), np.uint8)
    parts = members.select("node", F.expr(f"cast(shiftrightunsigned(node, {64 - part_bits}) as int)").alias("part"))
    for row in parts.groupBy("part").applyInArrow(mark, "part int, bits binary").collect():  # a bitmap of fixed size
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def member_texts(docs: DataFrame, text_col: str, bits: np.ndarray, size: int) -> DataFrame:
    """Node and text of the documents whose node may be in the bitmap, so that no other text is moved."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[int] = set()
        for whole in batches:
            for batch in slices(whole, 0):
                nodes = [set_node(s) if len(s) else None for s in shingle_sets(batch.column(0), size)]
                keep = []
                for row, node in enumerate(nodes):
                    if node is not None and node not in told and is_marked(shared.value, node):
                        told.add(node)
                        keep.append(row)
                yield pa.RecordBatch.from_arrays([pa.array([nodes[r] for r in keep], pa.int64()), batch.column(0).take(pa.array(keep, pa.int64()))], ["node", "text"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(run, "node long, text string")


def confirmed_links(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Real links (a, b) inside each neighbourhood of ``members`` (node, cluster, n_shingles), by their ``texts`` (node, text).

    A neighbourhood too large for one task is cut into blocks, and each pair of
    blocks is searched on its own.
    """
    weight = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    blocks = members.select("cluster", "node").join(weight, "cluster").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    sent = texts.join(blocks, "node").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    sent = sent.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})

    def run(key: tuple, table: pa.Table) -> pa.Table:
        i, j = key[1].as_py(), key[2].as_py()
        sets: dict[int, np.ndarray] = {}
        block: dict[int, int] = {}
        for batch in table.combine_chunks().to_batches():
            for part in slices(batch, 1):
                for node, own, shingles in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), shingle_sets(part.column(1), size), strict=True):
                    if node == (set_node(shingles) if len(shingles) else None):
                        sets[node], block[node] = shingles, own
        nodes = sorted(sets)
        links = []
        if nodes:
            own = np.array([block[n] for n in nodes])
            if (own == i).any() and (own == j).any():
                links = search_links([sets[n] for n in nodes], own == i, own == j, percent)
        return pa.table({"a": pa.array([nodes[a] for a, _ in links], pa.int64()), "b": pa.array([nodes[b] for _, b in links], pa.int64())})

    return sent.select("node", "text", "block", "cluster", "i", "j").groupBy("cluster", "i", "j").applyInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` (the smallest id that links reach) of every row.

    Two documents link when their word-shingle sets have a Jaccard similarity of
    at least ``percent`` / 100. Null and empty texts have no shingles and link
    with nothing. Repeated rows are documents of their own; a row without an id
    keeps a null component unless it is like one that has an id. Other columns
    are not carried along.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    described = describe(docs, "_id", "_text", size).checkpoint()
    rows = described.where("part is null").select("_id", "n_shingles", "node")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("_id").alias("_id"), F.max("n_shingles").alias("n_shingles"))
    levels = commonness(described)
    # Single shingles are few but tie together documents that share a passage; runs part these again.
    wide = possible_links(docs, "_text", levels, size, percent).select(F.explode(F.array("a", "b")).alias("node")).distinct()
    clusters = connected_components(possible_links(docs, "_text", levels, size, percent, rarest_runs, member_bits(wide)))
    members = nodes.join(clusters.withColumnRenamed("component", "cluster"), "node")
    texts = member_texts(docs, "_text", member_bits(members), size)
    links = confirmed_links(members, texts, size, percent)
    groups = connected_components(links)
    smallest = groups.join(nodes, "node").groupBy("component").agg(F.min("_id").alias("lowest"))
    by_node = nodes.join(groups.join(smallest, "component"), "node", "left").select("node", F.coalesce("lowest", "_id").alias("component_id"))
    return rows.join(by_node, "node", "left").select(F.col("_id").alias(id_col), "n_shingles", F.coalesce("component_id", "_id").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` but those that are like a row with a smaller id; of rows with the same id and text one stays."""
    found = similar_documents(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id")).select(F.col(id_col)).distinct()
    return docs.join(found, id_col, "left_anti")
