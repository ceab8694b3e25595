"""Whitening, mixing and spelling variants against plain versions, on small made-up rows with odd ones among them."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tripflow.llm import mixture, spelling, whitening

NAN, INF = float("nan"), float("inf")


def test_counts_of_eigenvalues_above_a_value():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 20):
        half = rng.standard_normal((size, size))
        matrix = half + half.T
        values = np.linalg.eigvalsh(matrix)
        for value in [*(values[:-1] + values[1:]) / 2, -100.0, 100.0, 0.0]:
            assert whitening.eigenvalues_above(matrix, value) == (values > value).sum()
    assert whitening.eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("values", [[9.0, 4.0, 1.0, 0.5, 0.1, 0.0], [5.0, 5.0, 5.0, 1.0, 1.0, 1e-9], [3.0] * 6, [2.0, 2.0 - 1e-10, 1.0, 1.0 - 1e-6, 0.3, 0.2], [0.0] * 6])
def test_leading_components_of_plain_close_and_equal_eigenvalues(values):
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((6, 6)))[0]
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    expected = [v for v in values if v > 1e-12][:4]
    np.testing.assert_allclose(found, expected, rtol=1e-9, atol=1e-14)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-9)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-9


SCHEMA = "vec_id long, embedding array<float>, label int, n int, x string"


def test_whitened_vectors_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(8)
    usual = (rng.standard_normal((300, 5)) * [3, 2, 1, 0.5, 0] + [100, 0, -7, 0, 1]).astype(np.float32).tolist()
    rows = [(i, v, None, 1, "x") for i, v in enumerate([*usual, *[usual[0]] * 50])]
    odd = [None, [1.0, NAN, 0.0, 0.0, 0.0], [INF, 0.0, 0.0, 0.0, 0.0], [None, 0.0, 0.0, 0.0, 0.0], [1.0], []]
    rows += [(1000 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(None, usual[1], 1, 1, "x")]
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA), components=3).collect()
    assert len(got) == 351 * 3 and {r["component"] for r in got} == {1, 2, 3}

    x = np.floor(64 * np.array(usual, float)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    signs = {}
    for r in got:
        if r["vec_id"] is None or r["vec_id"] >= 300:
            continue
        own, k = x[r["vec_id"]], r["component"]
        assert (r["n"], r["deviation"]) == (n, int(((n * own - sums) ** 2).sum()))
        expected = (own - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        if abs(expected) > 1e-3:
            assert signs.setdefault(k, np.sign(expected * r["whitened"])) == np.sign(expected * r["whitened"])
        assert abs(abs(r["whitened"]) - abs(expected)) < 1e-7
        assert abs(r["explained"] - values[-k] / values.sum()) < 1e-9 and r["identity_error"] < 1e-9


def test_whitening_without_usable_vectors(spark):
    assert whitening.whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, None, 1, 1, ""), (2, [1.0, 2.0], 1, 1, "")], SCHEMA)).count() == 0


def cheapest(patterns, quotas, most):
    """Largest filled amount and its least cost, by trying all flows."""
    best = (0, 0)
    arcs = [(p, s) for p, (sources, _) in enumerate(patterns) for s in sources]
    for amounts in product(*[range(most * patterns[p][1] + 1) for p, _ in arcs]):
        used, filled = Counter(), Counter()
        for (p, s), amount in zip(arcs, amounts, strict=True):
            used[p] += amount
            filled[s] += amount
        if all(used[p] <= most * size for p, (_, size) in enumerate(patterns)) and all(filled[s] <= q for s, q in enumerate(quotas)):
            cost = sum(max(0, used[p] - copy * size) for p, (_, size) in enumerate(patterns) for copy in range(1, most))
            best = max(best, (sum(amounts), -cost))
    return best


@pytest.mark.parametrize("seed", range(12))
def test_flow_fills_quotas_with_the_least_repetition(seed):
    rng = random.Random(seed)
    patterns = [([0], rng.randint(0, 3)), ([0, 1], rng.randint(0, 3)), ([1], rng.randint(0, 2)), ([1, 2], rng.randint(0, 2))]
    quotas = [rng.randint(0, 6) for _ in range(3)]
    used = mixture.routed(patterns, quotas, 2)
    assert (sum(used), -sum(max(0, u - size) for u, (_, size) in zip(used, patterns, strict=True))) == cheapest(patterns, quotas, 2)


def test_targets_stop_at_their_limit_and_share_the_rest():
    assert mixture.targets([100, 10, 50], [3, 1, 2], 240, 2) == [132.0, 20.0, 88.0]
    assert mixture.targets([0, 10], [3, 1], 15, 2) == [0.0, 15.0]
    assert mixture.targets([], [], 0, 2) == []


def test_every_source_gets_its_target(spark):
    rng = random.Random(2)
    rows = [(i, " \n".join(["wört"] * rng.choice([0, 1, 5, 40, 900])), rng.choice(["b", "a", "Z", None, "ü"]), i) for i in range(400)]
    rows += [(500, None, "a", 0), (501, "", None, 0), (None, "one two", "b", 0), (None, "one two", "b", 0), (502, "x " * 30_000, "ü", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixture.document_mix(docs).collect()
    assert len(got) == len(rows)
    source, expected = {r[0]: r[2] for r in rows}, Counter()
    for _, text, name, _ in rows:
        expected[name] += len((text or "").split())
    total = defaultdict(int)
    for r in got:
        name = source[r["doc_id"]]
        assert r["source_size"] == expected[name] and 0 <= r["taken"] <= 2 * r["size"]
        total[name, r["target"]] += r["taken"]
    assert all(abs(taken - target) <= 1 for (_, target), taken in total.items()) and len(total) == 5
    assert abs(sum(target for _, target in total) - 1.5 * sum(expected.values())) < 1e-6
    assert sorted(map(str, mixture.document_mix(docs.repartition(5)).collect())) == sorted(map(str, got))
    assert mixture.document_mix(docs.limit(0)).count() == 0


def test_documents_of_several_sources_help_where_words_are_short(spark):
    rows = [(i, 10, ["a"]) for i in range(10)] + [(i, 10, ["b", "a"]) for i in range(10, 40)] + [(90, 10, []), (91, 10, None)]
    taken, sources = mixture.mixed(spark.createDataFrame(rows, "id int, size int, of array<string>"), "of", "size", weights=(1, 1), epochs=1.0)
    got = {r["id"]: r["taken"] for r in taken.collect()}
    assert len(got) == 42 and got[90] == got[91] == 0
    assert sum(got.values()) == 400 and all(n == 10 for i, n in got.items() if i < 40)
    assert {r["source"]: r["source_size"] for r in sources.collect()} == {"a": 400, "b": 300}


LETTERS = "abcé×"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if abs(len(other) - len(word)) < 2 and one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    return out


@pytest.mark.parametrize("least", [-1, 3, 50])
def test_every_near_word_is_found(spark, monkeypatch, least):
    rng = random.Random(least)
    counts = {"".join(rng.choices(LETTERS, k=rng.randint(5, 8))): rng.randint(3, 90) for _ in range(700)} | {"aaaaa": 40, "aaaaaa": 90, "aaaaaaa": 5}
    whole = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: whole(words, least))
    got = {r["word"]: r for r in spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    expected = plain_variants(counts)
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == expected
    for word, row in got.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert row["root"] == root


def test_words_are_counted_with_their_slips(spark):
    rng = random.Random(1)
    names = ["Straße", "ÉTUDE", "colour", "color", "coloür", "a×b÷cd", "four", "x1234", "Łódźki"]
    rows = [(i, " ,".join(rng.choices(names, k=rng.randint(0, 60)))) for i in range(150)] + [(900, None), (901, ""), (3, "colour " * 20_000)]
    expected = Counter()
    for doc, text in rows:
        for run in spelling.re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in run)
            checksum = zlib.crc32(f"{doc}:{run}".encode())
            if checksum % 97 == 0:
                run = run[: checksum % len(run)] + run[checksum % len(run) + 1 :]
            expected[run] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'' as word")
    got = {r["word"]: r["n"] for r in spelling.word_table(docs).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
