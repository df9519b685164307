"""Near duplicates, benchmark passages and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from plugscope.llm import decontaminate, repeated_text, simhash
from tests.llm.rows import SCHEMA, rows, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    votes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def _groups(marks, most):
    """Components by comparing everything with everything."""
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= most and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_simhash_groups(docs):
    data = rows()
    marks = [_fingerprint(r[1]) for r in data]
    group = _groups(marks, 4)
    least = {g: min((r[0] for r, h in zip(data, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], m, least[g]) for r, m, g in zip(data, marks, group))
    got = Counter((r[0], r[1] % (1 << 64), r[2]) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == want


def test_one_row_of_each_group_stays(docs):
    kept = simhash.one_per_group(docs).collect()
    marks = [_fingerprint(r[1]) for r in rows()]
    assert kept[0].__fields__ == docs.columns
    assert len(kept) == len(set(_groups(marks, 4)))


@pytest.mark.parametrize("most", [2, 4, 7])
def test_links_within_random_fingerprints(spark, most):
    r = np.random.default_rng(most)
    base = r.integers(0, 1 << 63, 12)
    marks = {int(b) ^ sum(1 << int(x) for x in set(r.integers(0, 63, n))) for b in base for n in range(12)}
    marks = sorted(marks)
    links = simhash.near_links(spark.createDataFrame([(m,) for m in marks], "fingerprint BIGINT"), most).collect()
    assert all((a ^ b).bit_count() <= most for a, b in links)
    group = {m: m for m in marks}
    for a, b in links:
        old, new = group[a], group[b]
        group = {m: new if g == old else g for m, g in group.items()}
    assert len(set(group.values())) == len(set(_groups(marks, most)))


def test_benchmark_passages(spark, docs):
    texts = [r[1] for r in rows()]
    items = [(1, texts[3][:200]), (2, "One, TWO three"), (2, "One, TWO three"), (3, None), (4, ""), (5, words(70, 40)),
             (None, texts[7][50:300]), (6, "ab " * 12)]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = defaultdict(set)
    for item, text in items:
        w = split(_lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(item and str(item))
    want = Counter()
    for row in rows():
        w, hit, found = split(_lower(row[1])), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if held := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= held
        want[row[0], len(w), len(hit), tuple(sorted(found, key=lambda x: (x is None, x or "")))] += 1
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")

    def outcome():
        found = decontaminate.find_benchmark_passages(docs, benchmark, keep=["doc_id"]).collect()
        return Counter((r["doc_id"], r["n_words"], sum(x["end"] - x["first"] for x in r["hit_runs"]), tuple(r["items"])) for r in found)

    assert outcome() == want
    whole, decontaminate.BLOCK_BYTES = decontaminate.BLOCK_BYTES, 300  # several blocks
    try:
        assert outcome() == want
    finally:
        decontaminate.BLOCK_BYTES = whole
    empty = decontaminate.find_benchmark_passages(docs, benchmark.limit(0))
    assert empty.where("size(items) > 0").count() == 0 and "score" in empty.columns


@pytest.mark.parametrize("together,size", [(repeated_text.TOGETHER, repeated_text.SLICE), (0, 300)])
def test_repeated_passages(docs, monkeypatch, together, size):
    monkeypatch.setattr(repeated_text, "TOGETHER", together)
    monkeypatch.setattr(repeated_text, "SLICE", size)
    data = [(r[0], (r[1] or "").encode()) for r in rows()]
    seen = Counter(t[i:i + 100] for _, t in data for i in range(len(t) - 99))
    want = Counter()
    for key, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - 99):
            if seen[text[i:i + 100]] > 1:
                gone[i:i + 100] = b"\1" * 100
        want[key, len(text), bytes(c for c, g in zip(text, gone) if not g), len(re.findall(b"\1+", bytes(gone)))] += 1
    got = repeated_text.remove_repeats(docs, length=100, keep=["doc_id"]).collect()
    assert Counter((r["doc_id"], r["n_bytes"], bytes(r["remaining"]), len(r["removed"])) for r in got) == want


def test_empty_tables(docs):
    none = docs.limit(0)
    assert simhash.near_duplicate_groups(none).count() == 0
    assert simhash.one_per_group(none).count() == 0
    assert repeated_text.remove_repeats(none).count() == 0
