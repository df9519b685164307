"""MinHash groups, spelling variants and whitening against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from plugscope.llm import minhash, spelling, whitening
from tests.llm.rows import SCHEMA, rows, words


# ---------------------------------------------------------------- near duplicates

def _shingles(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))) if w else frozenset()


def _groups(texts, width, percent=80):
    sets = [_shingles(t, width) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sets, group


def _edited(text, seed, n):
    """A copy with ``n`` words replaced."""
    r, w = random.Random(seed), text.split()
    for i in r.sample(range(len(w)), n):
        w[i] = f"new{r.randint(0, 99)}"
    return " ".join(w)


def _family():
    """Copies of one text, edited so much that many are linked only through others."""
    base = words(1, 60)
    return [_edited(base, s, s % 7) for s in range(60)] + ["a", "a", "a b", "b a", "a b a b a", "a b a b"]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(spark, width):
    data = rows() + [(100 + i, t, "en", "a", "s", "n", "i") for i, t in enumerate(_family())]
    sets, group = _groups([r[1] for r in data], width)
    least = {g: min((r[0] for r, h in zip(data, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(data, sets, group))
    docs = spark.createDataFrame(data, SCHEMA).repartition(3)
    assert Counter(map(tuple, minhash.near_duplicate_groups(docs, shingle=width).collect())) == want


def test_near_duplicates_of_no_documents(spark):
    assert minhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sketches_agree_as_often_as_the_sets(spark):
    """Bands of short and long texts match with the chance that their overlap gives."""
    sketcher, r = minhash.Sketcher(400, 1), np.random.default_rng(5)
    for size in (5, 50, 5000):
        shares = []
        for _ in range(20):
            union = np.sort(r.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            part = np.sort(r.choice(union, size * 4 // 5, replace=False))
            shares.append((sketcher.keys(union) == sketcher.keys(part)).mean())
        assert abs(np.mean(shares) - 0.8) < 0.03


def test_unlinked_texts_in_one_bucket_are_all_compared(spark):
    """A bucket whose centre is linked to no other member still yields its links."""
    texts = {n: t for n, t in enumerate([words(9, 40), *(words(s, 40) for s in (2, 2, 3, 3, 4))])}
    texts = {n: _edited(t, n, 1) for n, t in texts.items()}
    sets = spark.createDataFrame(
        [(n, minhash.shingle_hashes(t.encode(), 1).view(np.int64).tolist()) for n, t in texts.items()],
        "node BIGINT, hashes ARRAY<BIGINT>")
    shared = spark.createDataFrame([(7, n, 40, 0, 40) for n in texts],
                                   "key BIGINT, node BIGINT, size BIGINT, centre BIGINT, centre_size BIGINT")
    assert set(map(tuple, minhash.text_groups(shared, sets, 80).collect())) == {(2, 1), (4, 3)}


def test_alike_texts_of_many_groups_take_one_link_for_each_group(spark):
    sets = spark.createDataFrame([(n, [*range(40), 100 + n]) for n in range(30)], "node BIGINT, hashes ARRAY<BIGINT>")
    members = spark.createDataFrame([(n, 41, n, 0) for n in range(30)], "node BIGINT, size BIGINT, root BIGINT, family BIGINT")
    links = minhash.links_between_groups(members, sets, 80)
    assert links.count() == 29
    assert minhash.connected_components(links, "a", "b").where("root = 0").count() == 29


# ---------------------------------------------------------------- spelling variants

def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(texts):
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    n = {w: k for w, k in found.items() if len(w) >= 5 and k >= 3}
    near = {w: sorted((v for v in n if _near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def test_spelling_variants(spark):
    r = random.Random(3)
    made = ["".join(r.choice("abÄä") for _ in range(r.randint(4, 7))) for _ in range(400)]
    texts = [" ".join(r.choices(made, [1 / (i + 1) for i in range(400)], k=300)) for _ in range(12)]
    texts += ["aaaaa aaaaa aaaaa aaaaaa aaaaaa aaaaaa aaaaaa aaaaaa aaaaaa", "colour " * 3 + "color, " * 6 + "colr-" * 12,
              ("z" * 3000 + " ") * 3 + ("z" * 3001 + " ") * 6]
    data = rows() + [(i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    got = spelling.spelling_variants(spark.createDataFrame(data, SCHEMA).repartition(3))
    assert {(g.word, g.n, g.n_near, g.form, g.form_n, g.root) for g in got.collect()} == _variants(d[1] for d in data)
    assert got.count() == got.select("word").distinct().count()


def test_spelling_variants_of_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []


# ---------------------------------------------------------------- whitening

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, component STRING, n STRING"


def _vectors(seed, n, dims):
    r = np.random.default_rng(seed)
    mixed = r.normal(size=(n, dims)) @ r.normal(size=(dims, dims)) * 0.1
    return [(i, [float(np.float32(c)) for c in v], "c", None) for i, v in enumerate(mixed)]


def test_product_sums_are_exact():
    r = np.random.default_rng(1)
    for high in (1, 2, 1000, 1 << 50):
        x = r.integers(-high, high, (130, 5))
        sums, products = whitening.scatter(x)
        exact = x.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitening(spark):
    data = _vectors(2, 300, 10)
    odd = [(900, None, None, None), (901, [], None, None), (902, [None] + [0.1] * 9, None, None),
           (903, [math.nan] * 10, None, None), (904, [math.inf] * 10, None, None), (905, [0.5] * 3, None, None)]
    good = [*data, data[5], data[5], (None, data[7][1], None, None)]
    got = whitening.whiten(spark.createDataFrame(good + odd, VECTORS).repartition(3)).collect()
    x = [[math.floor(1024 * c) + 100_000 for c in v[1]] for v in good]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array([[a - s / n for a, s in zip(v, sums)] for v in x])
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    want = {}
    for v, row, c in zip(good, x, centred):
        for k in range(1, 9):
            key = (v[0], k, n, sum((n * a - s) ** 2 for a, s in zip(row, sums)))
            want.setdefault(key, []).append(c @ columns[:, -k] / math.sqrt(values[-k]))
    assert len(got) == 8 * n
    assert Counter((g.vec_id, g.component, g.n, int(g.deviation)) for g in got) == Counter({k: len(v) for k, v in want.items()})
    sign = {}
    for g in got:
        w = want[g.vec_id, g.component, g.n, int(g.deviation)][0]
        assert abs(g.whitened - sign.setdefault(g.component, np.sign(g.whitened * w)) * w) < 1e-9
        assert abs(g.explained - values[-g.component] / values.sum()) < 1e-9 and g.identity_error < 1e-9


def test_vectors_without_variance_or_without_rows_give_none(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).collect() == []
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25], None, None)] * 3, VECTORS)).collect() == []


def test_directions_without_variance_are_left_out(spark):
    data = [(i, [v[0], 0.5, v[0]], None, None) for i, v, _, _ in _vectors(3, 50, 2)]
    got = whitening.whiten(spark.createDataFrame(data, VECTORS)).collect()
    assert {g.component for g in got} == {1} and got[0].identity_error < 1e-9


def test_entries_of_any_size(spark):
    data = [(i, [3e38 * (-1) ** i, float(i)], None, None) for i in range(6)]
    assert len(whitening.whiten(spark.createDataFrame(data, VECTORS), most=1).collect()) == 6
