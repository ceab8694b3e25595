"""Exact byte-pair encoding by backtracking over longest token matches, and its inverse.

A token sequence is what the merge rules produce exactly when each neighbouring
pair of tokens is compatible: encoding the two joined strings gives the two
tokens back. So the encoder takes the longest token at each position (all of
them found by one Aho-Corasick pass), asks the pair table whether it may follow
the last token, and otherwise tries the next shorter token or steps back. Every
position is given up at most once, which keeps the work linear in the text.
"""

from __future__ import annotations

import json
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.arrow import map_batches

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Unicode versions disagree on letters outside these ranges; texts with such characters are split by the tokenizers library.
SETTLED = regex.compile(r"[\x00-\u0557\u2010-\u2070\u20a0-\u20bf]*")
CACHED_PIECES = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary file, the tables the encoder needs, and the offset table of the decoder."""

    def __init__(self, path_or_text: str) -> None:
        text = path_or_text if path_or_text.lstrip().startswith("{") else _read(path_or_text)
        spec = json.loads(text)
        letters = byte_letters()
        model = spec["model"]
        to_bytes = {word: bytes(letters[c] for c in word) for word in model["vocab"]}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.id_of = {to_bytes[w]: i for w, i in model["vocab"].items() if w not in self.specials}
        self.bytes_of = {i: b for b, i in self.id_of.items()} | {i: t.encode() for t, i in self.specials.items()}
        self.rank: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, rule in enumerate(model["merges"]):
            left, right = (self.id_of[to_bytes[w]] for w in (rule.split(" ") if isinstance(rule, str) else rule))
            whole = self.id_of[self.bytes_of[left] + self.bytes_of[right]]
            self.merged[left, right] = whole
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = (left, right), rank
        self.shorter = {i: self._longest_proper_prefix(b) for b, i in self.id_of.items()}
        self.compatible: dict[tuple[int, int], bool] = {}
        self.finder = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), i))
        self.finder.make_automaton()
        size = max(self.bytes_of) + 1
        self.blob = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(self.bytes_of.get(i, b"")) for i in range(size)])])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    def _longest_proper_prefix(self, token: bytes) -> int | None:
        return next((self.id_of[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.id_of), None)

    def may_follow(self, left: int, right: int) -> bool:
        """True when no merge rule joins bytes across the border before both tokens are complete."""
        known = self.compatible.get((left, right))
        if known is None:
            known = self.compatible[left, right] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        # Pieces that touch the border, each with the ranks of the rules that make it and use it up.
        for a, a_from, a_to in self._spine(left, 1):
            for b, b_from, b_to in self._spine(right, 0):
                rank = self.rank.get(self.merged.get((a, b), -1))
                # Two uses of one rule that overlap are applied from the left, hence the two kinds of comparison.
                if rank is not None and max(a_from, b_from) < min(a_to, b_to) and rank < a_to and rank <= b_to:
                    return False
        return True

    def _spine(self, token: int, side: int) -> list[tuple[int, float, float]]:
        spine, until = [], float("inf")
        while True:
            since = self.rank.get(token, -1)
            spine.append((token, since, until))
            if token not in self.parts:
                return spine
            token, until = self.parts[token][side], since

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one pre-split piece."""
        data = piece.encode()
        if data in self.id_of and len(data) == 1:
            return [self.id_of[data]]
        longest: list[int] = [0] * len(data)
        for end, (length, token) in self.finder.iter(data.decode("latin-1")):
            longest[end - length + 1] = token
        open_at = bytearray(b"\x01") * (len(data) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(data):
            step = len(self.bytes_of[token])
            if open_at[at + step] and (not out or self.may_follow(out[-1], token)):
                out.append(token)
                at += step
                token = longest[at] if at < len(data) else token
                continue
            shorter = self.shorter[token]
            while shorter is None:
                open_at[at] = 0
                token = out.pop()
                at -= len(self.bytes_of[token])
                shorter = self.shorter[token]
            token = shorter
        return out

    def split(self, text: str) -> list[str]:
        if text.isascii() or SETTLED.fullmatch(text):
            return SPLIT.findall(text)
        from tokenizers.pre_tokenizers import ByteLevel

        return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a token sequence, gathered through the offset table."""
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        return self.blob[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


class PieceCache(dict):
    """Remembers the tokens of frequent pieces; starts anew when full, so memory stays bounded."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        tokens = self.vocabulary.encode_piece(piece)
        if len(piece) <= 64:
            self[piece] = tokens
        return tokens


class Encoder:
    """Text to token ids; the strings of special tokens become those tokens."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.cache = vocabulary, PieceCache(vocabulary)

    def __call__(self, text: str) -> list[int]:
        special = self.vocabulary.special_pattern
        if special is None or not special.search(text):
            return list(chain.from_iterable(map(self.cache.__getitem__, self.vocabulary.split(text))))
        out: list[int] = []
        for part in special.split(text):
            if part in self.vocabulary.specials:
                out.append(self.vocabulary.specials[part])
            elif part:
                out.extend(chain.from_iterable(map(self.cache.__getitem__, self.vocabulary.split(part))))
        return out


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``id_col`` and ``token_ids`` (array of int), one row per input row.

    Null and empty texts have no tokens. Other columns are not carried along, so
    none can clash. The vocabulary file is read once by the caller's process and
    travels with the tasks; its size does not depend on the data.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_read(vocabulary_path))
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        encoder = Encoder(Vocabulary(spec.value))

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            ids = [encoder(text) if text else [] for text in batch.column(1).to_pylist()]
            flat = np.fromiter(chain.from_iterable(ids), np.int32, sum(map(len, ids)))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            return {"id": batch.column(0), "token_ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}

        return work

    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), make, f"`{id_col}` {kind}, token_ids array<int>")


def decode(tokens: DataFrame, vocabulary_path: str, id_col: str = "doc_id", tokens_col: str = "token_ids") -> DataFrame:
    """Texts of token sequences: ``id_col``, the tokens and ``text``; a null sequence gives an empty text.

    Bytes that do not form valid UTF-8 become replacement characters.
    """
    spec = tokens.sparkSession.sparkContext.broadcast(_read(vocabulary_path))
    kind = tokens.schema[id_col].dataType.simpleString()

    def make():
        vocabulary = Vocabulary(spec.value)

        def work(batch: pa.RecordBatch) -> dict[str, object]:
            lists = batch.column(1)
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = [vocabulary.decode(flat[a:b]).decode("utf-8", "replace") for a, b in pairwise(ends)]
            return {"id": batch.column(0), "token_ids": lists, "text": texts}

        return work

    whole = F.coalesce(F.col(tokens_col), F.array().cast("array<int>")).alias("token_ids")
    return map_batches(tokens.select(F.col(id_col), whole), make, f"`{id_col}` {kind}, token_ids array<int>, text string")


def token_digest(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of tokens, a digest of the ids and one of the text decoded from them."""
    both = decode(encode(docs, vocabulary_path), vocabulary_path)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
