"""The table operators against plain versions of what they promise, on small made-up rows with odd ones among them."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tripflow.llm import decontaminate, jaccard, lines, passages, phrases, suffixes

SCHEMA = "doc_id long, text string, source string, score double"
WORDS = ["ab", "cé", "def", "x", "hello", "y\n", "zz", "q"] + [f"w{n}" for n in range(60)]


def made_up(seed: int) -> list[tuple]:
    """Random texts that share passages, with copies, edits, repeats, and empty and missing texts."""
    rng = random.Random(seed)

    def text(n: int) -> str:
        return " ".join(rng.choice(WORDS) for _ in range(n))

    passages = [text(rng.randint(10, 60)) for _ in range(12)]
    texts = [" ".join(rng.choice([rng.choice(passages), text(rng.randint(1, 30)), "a " * 50]) for _ in range(rng.randint(0, 6))) for _ in range(70)]
    for original in texts[:25]:
        words = original.split()
        for _ in range(len(words) // 30):
            words[rng.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += ["", None, " \n", passages[0], passages[0], "one two"]
    return [(n * 3 % 1009, t, rng.choice(["a", None]), None) for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up(4)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(parts: bytes) -> str:
    return hashlib.sha256(parts).hexdigest()


def test_text_of_earlier_documents_is_removed(docs, rows, nothing):
    first = {}
    for doc, text in sorted((r[:2] for r in rows), key=lambda r: r[0]):
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc)
    want = {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc:
                cut[i : i + 50] = b"\1" * 50
        spans = sum(c and not before for c, before in zip(cut, b"\0" + cut, strict=False))
        want[doc] = (len(data), sum(cut), spans, digest(bytes(b for b, c in zip(data, cut, strict=True) if not c)))
    assert {r[0]: tuple(r[1:]) for r in suffixes.removal_digest(docs).collect()} == want
    assert suffixes.removal_digest(nothing).count() == 0


def test_phrases_that_start_earlier_are_removed(docs, rows, nothing):
    seen, want = set(), {}
    for doc, text in sorted((r[:2] for r in rows), key=lambda r: r[0]):
        words = (text or "").encode().split()
        cut = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                cut[i : i + 20] = [True] * 20
            seen.add(window)
        want[doc] = (len(words), sum(cut), digest(b" ".join(w for w, c in zip(words, cut, strict=True) if not c)))
    assert {r[0]: tuple(r[1:]) for r in phrases.phrase_digest(docs).collect()} == want
    assert phrases.phrase_digest(nothing).count() == 0


@pytest.mark.parametrize("block", [jaccard.BLOCK_SHINGLES, 300])
def test_similar_documents_are_joined(docs, rows, nothing, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", block)  # a small one cuts neighbourhoods into several tasks

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    want = {doc: (len(sets[doc]), group[doc]) for doc in sets}
    assert {r[0]: tuple(r[1:]) for r in jaccard.similar_documents(docs).collect()} == want
    if block == 300:
        assert jaccard.similar_documents(nothing).count() == 0


def test_benchmark_items_are_found_after_edits(spark, nothing):
    rng = random.Random(2)
    item = [f"b{rng.randrange(500)}" for _ in range(40)]
    edited = [w if n % 7 else "other" for n, w in enumerate(item)]
    around = " ".join(f"c{rng.randrange(500)}" for _ in range(300))
    texts = [f"{around} {' '.join(item)} {around}", f"{around} {' '.join(edited).upper()}", around, "", None, " ".join(item[:6])]
    docs = spark.createDataFrame([(n, t, None, None) for n, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, ""), (None, "x y z"), (10, "two words")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["share"] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(0, 7), (1, 7)} and found[0, 7] == 1.0
    assert {r["doc_id"] for r in decontaminate.without_leaks(docs, benchmark).collect()} == {2, 3, 4, 5}
    assert decontaminate.find_leaks(docs, benchmark.where("false")).count() == 0
    assert decontaminate.find_leaks(nothing, benchmark).count() == 0


def test_passages_that_many_items_share_are_found_without_the_question(spark):
    passage = " ".join(f"p{n}" for n in range(40))
    benchmark = spark.createDataFrame([(n, f"{passage} " + " ".join(f"q{n}w{i}" for i in range(10))) for n in range(8)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before it {passage} and after", None, None), (2, "p1 p2 p3 and other words", None, None)], SCHEMA)
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(1, n) for n in range(8)}


def test_short_items_and_scripts_without_spaces(spark):
    items = {1: "Paris", 2: "two words", 3: "法国的首都是哪里？", 4: "ประเทศไทยอยู่ที่ไหน"}
    texts = ["paris!", "He went to Paris, in two words.", "Two words", f"今天天气很好。{items[3]}我们走吧。", f"คำ {items[4]} คำ", "今天天气很好。我们走吧。"]
    docs = spark.createDataFrame([(n, t, None, None) for n, t in enumerate(texts)], SCHEMA)
    found = decontaminate.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["share"]) for r in found.collect()} == {(0, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 1.0)}


def test_leaks_among_common_words_equal_a_full_alignment():
    rng, search = random.Random(5), decontaminate.Search()
    common = [f"w{int(1.5 ** rng.uniform(0, 17))}" for _ in range(5000)]  # a few words make up most of the text

    def run(size):
        start = rng.randrange(len(common) - size)
        return rng.sample(common[start : start + size], size)

    items = [run(rng.randint(12, 40)) for _ in range(60)]
    known = decontaminate.prepared(list(range(60)), [" ".join(item) for item in items], search)
    expected = 0
    for _ in range(60):
        copied = [w if rng.random() > 0.06 else "edited" for w in rng.choice(items)]
        text = run(80) + copied + run(80)
        words = decontaminate.words_of(decontaminate.normal(pa.array([" ".join(text)]))).hashes
        want = {n: share for n, own in enumerate(known.words) if (share := decontaminate.align(own, words)[0] / (2 * len(own))) >= 0.6}
        got = {n: share for n, share, _ in decontaminate.leaks_in(words, known, search)}
        assert want.items() <= got.items()
        expected += len(want)
    assert expected >= 55


def test_lines_that_many_documents_share_are_removed(spark, nothing):
    own = [" ".join(f"d{n}w{i}" for i in range(60)) for n in range(6)]
    shared = " ".join(f"s{i}" for i in range(100))
    texts = [f"{own[n]}\n{shared if n % 2 else shared.upper()}" for n in range(5)] + [own[5], None, "short text"]
    docs = spark.createDataFrame([(n, t, "host", None) for n, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in lines.judged(docs, most_documents=3).collect()}
    assert [found[n]["kept"] for n in range(8)] == [True, False, False, False, False, True, False, False]
    assert found[1]["n_words_left"] == 60 and found[6]["n_words"] == 0 and found[7]["base_failed"]
    assert lines.judged(nothing).count() == 0


@pytest.mark.parametrize("size", [40, 400])
def test_lines_are_common_by_their_share_of_a_host(spark, size):
    shared, rare = (" ".join(f"{c}{i}" for i in range(100)) for c in "sr")
    ends = ["\n" + shared if n % 10 == 0 else "\n" + rare if n % 40 == 1 else "" for n in range(size)]
    texts = [" ".join(f"d{n}w{i}" for i in range(60)) + end for n, end in enumerate(ends)]
    texts += [texts[1]] * size  # copies of one document do not make its lines common
    docs = spark.createDataFrame([(n, t, "host", None) for n, t in enumerate(texts)], SCHEMA)
    dropped = {r["doc_id"] for r in lines.judged(docs).where("not kept").collect()}
    assert dropped == set(range(10, size, 10))


@pytest.mark.parametrize("by_words", [False, True])
def test_long_texts_are_cut_without_losing_windows(monkeypatch, by_words):
    texts = ["  ab cde\n" * 300, "é f " * 90, "", "x" * 2000 + " y z" * 40]
    unit = passages.Unit(words=by_words, window=7, anchor=3)
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(range(4))], ["text", "doc"])

    def found():
        out = []
        for tokens, rows, before in passages.token_runs(batch, unit):
            pieces = passages.pieces_of(tokens, unit)
            for anchor, owner, begin, end in zip(pieces.anchor, pieces.owner, pieces.begin, pieces.end, strict=True):
                for at in range(begin, end - unit.window + 1):
                    window = tokens.data[tokens.starts[at] : tokens.ends[at + unit.window - 1]].tobytes()
                    out.append((rows.column(1)[int(owner)].as_py(), int(at - tokens.first[owner] + before), window, int(anchor)))
        return sorted(out)

    whole = found()
    monkeypatch.setattr(passages, "PART_BYTES", 100)
    assert found() == whole and len(whole) > 500


def test_many_suffixes_are_sorted_in_groups(monkeypatch):
    rng = random.Random(6)
    shared = bytes(rng.choices(b"abcd", k=70))
    content = [shared[rng.randint(0, 9) :] + bytes(rng.choices(b"ab", k=9)) for _ in range(60)]
    gathered = passages.Gathered(np.zeros(60, np.int32), np.arange(60) % 25, np.zeros(60, np.int16), np.arange(60), content)

    def covered():
        return {(p, i) for p, b, e in zip(*suffixes.repeated_bytes(gathered, 50), strict=True) for i in range(b, e)}

    whole = covered()
    monkeypatch.setattr(suffixes, "SUFFIXES", 40)
    assert covered() == whole and whole


def test_rows_without_an_id_are_documents_of_their_own(spark):
    rng = random.Random(3)
    rows = [(None, "".join(rng.choices("abcdefgh", k=120)), "a", 0.0) for _ in range(2000)]
    kept = suffixes.without_repeats(spark.createDataFrame([*rows, (5, rows[0][1], "a", 0.0)], SCHEMA), carried="source")
    assert {(r["doc_id"], bytes(r["kept"]).decode(), r["source"]) for r in kept.collect()} == {(None, r[1], "a") for r in rows[1:]} | {(5, rows[0][1], "a"), (None, "", "a")}


def test_base_counts_equal_those_of_a_plain_count(spark):
    rng = random.Random(9)
    words = ["ab", "cé#", "$", "<x>", "a b", "漢字", "%%"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", "\r\n", "\n\n"]) for _ in range(rng.randint(0, 130))) for _ in range(150)]
    rows = [(n, t, rng.choice(["s", None]), None) for n, t in enumerate([*texts, None, "", " \n \n", "same line\nsame line\nsame line"])]
    got = {r["doc_id"]: r for r in lines.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    spaces = " \t\n\v\f\r"
    for doc, text, *_ in rows:
        text = text or ""
        own = "".join(" " if c in spaces else c for c in text).split(" ")
        own = [w for w in own if w]
        full = [line for line in text.split("\n") if line.strip(spaces)]
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        expected = (len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(full) - len(set(full)), len(repeated))
        r = got[doc]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, doc
        assert r["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
