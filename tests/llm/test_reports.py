"""The corpus reports over whole tables, column by column, against plain Python;
and rows that once stopped an operator."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from plugscope.llm import (decontaminate, minhash, packing, quality_rules, repeated_text, secrets, simhash, warc)
from tests.llm.rows import SCHEMA, rows, words

TEXTS = dict(enumerate(dict.fromkeys(r[1] for r in rows())))
# Made-up credentials, a repeated passage of over 400 bytes, and a benchmark item inside a text.
PASSAGE = words(80, 100)
TEXTS |= {100: 'PASSWORD: "abc123" ' + "0123456789abcdef" * 2, 101: PASSAGE + " x", 102: "é " + PASSAGE, 103: words(3, 12).upper(),
          104: "AKIA" + "Q" * 20 + " token=abc", 105: TEXTS[3]}
ITEMS = [(1, words(80, 12)), (2, "one Two three"), (3, None), (10, TEXTS[3][:90])]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en" if i % 4 else None, "ab"[i % 2]) for i, t in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING, lang STRING, source STRING").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://x/{i}", t) for i, t in TEXTS.items()]
    spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING").write.parquet(f"{folder}/pages.parquet")
    return folder


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _least_reachable(ids, linked):
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_repeated_passages_report(spark, root):
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    seen = Counter(t[i:i + 400] for t in data.values() for i in range(len(t) - 399))
    want = set()
    for key, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        rest = bytes(c for c, g in zip(text, gone) if not g)
        want.add((key, len(text), len(text) - len(rest), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(rest).hexdigest()))
    got = _rows(repeated_text.repeated_text_report(spark, root), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == want and sum(r[2] > 0 for r in got) >= 4


def test_simhash_report(spark, root):
    marks = {}
    for i, t in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        votes = [xxhash.xxh64_intdigest(" ".join(w[j:j + 4]), 42) for j in range(max(1, len(w) - 3))] if w else []
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))
    group = _least_reachable(marks, lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    got = _rows(simhash.near_duplicates_report(spark, root), "doc_id", "fingerprint", "component_id")
    assert got == {(i, f"{m:016x}", group[i]) for i, m in marks.items()}


def test_minhash_report(spark, root):
    sets = {}
    for i, t in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else set(w)
    group = _least_reachable(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = _rows(minhash.near_duplicates_report(spark, root), "doc_id", "n_shingles", "component_id", "kept")
    assert got == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_benchmark_report(spark, root):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = defaultdict(set)
    for item, text in ITEMS:
        w = split(_lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    want = set()
    for key, text in TEXTS.items():
        w, hit, found = split(_lower(text)), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if held := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= held
        want.add((key, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = _rows(decontaminate.benchmark_overlap_report(spark, root), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == want and sum(r[5] for r in got) >= 3


def test_secrets_report(spark, root):
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    want = set()
    for key, text in TEXTS.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        count = Counter(s[2] for s in spans)
        want.add((key, *(count[k] for k in kinds), hashlib.sha256(listed.encode()).hexdigest()))
    assert _rows(secrets.secrets_report(spark, root), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_archive_report(spark, root):
    first, want = {}, set()
    for key, text in sorted(TEXTS.items()):
        payload = (text or "").encode()
        kind = "revisit" if payload in first else "response"
        want.add((key, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), kind, first.get(payload)))
        first.setdefault(payload, key)
    assert _rows(warc.archived_pages(spark, root), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == want


def test_archive_without_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def test_pipeline(spark, root):
    """Each stage keeps clean documents, drops what it names, and takes none."""
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = stages["quality rules"](spark, docs, root)
    good = {i for i, t in TEXTS.items() if t in {words(n, 60 + 10 * n) for n in range(12)}}
    assert kept.columns == docs.columns and good <= {r.doc_id for r in kept.collect()} and not kept.where("text IS NULL").count()
    one = {r.doc_id for r in stages["near duplicates"](spark, docs, root).collect()}
    assert 3 in one and 105 not in one
    clean = {r.doc_id for r in stages["benchmark decontamination"](spark, docs, root).collect()}
    assert not clean & {3, 101, 102, 105} and {0, 1, 2} <= clean
    assert {r.doc_id for r in stages["source mixing"](spark, docs, root).collect()} == set(TEXTS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0, name


def test_columns_named_like_the_operators_own(spark):
    names = ["kept_id", "kept_hash", "copies", "text_hash", "range_id", "ranges", "its_language", "its_reference", "_id"]
    docs = spark.createDataFrame([(*r[:3], *names) for r in rows()], "doc_id BIGINT, text STRING, lang STRING, " + ", ".join(f"{n} STRING" for n in names))
    for out in (simhash.one_per_group(docs), repeated_text.remove_repeats(docs, length=100), quality_rules.judge_documents(docs)):
        assert all({r[n] for r in out.collect()} == {n} for n in names)


def test_unlabelled_texts_in_any_letters_stay(spark):
    # Made-up words in Cyrillic letters, without a language.
    cyrillic = str.maketrans("abcdefghij", "абвгдежзий")
    data = [(i, words(i, 120), "en") for i in range(40)] + [(100 + i, words(i, 120).translate(cyrillic), None) for i in range(20)]
    judged = quality_rules.judge_documents(spark.createDataFrame(data, "doc_id BIGINT, text STRING, lang STRING"))
    assert judged.where("kept").count() == 60


@pytest.mark.parametrize("blank", [" ", "\n", " \n"])
def test_long_runs_of_blanks_are_packed(spark, blank):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = {i: t for t, i in packing.load_ranks(vocabulary).items()}
    text = "a" + blank * 1_000_000 + "b"
    packed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING"), vocabulary, length=4096).collect()
    pieces = {r["doc_offsets"][0]: np.frombuffer(r["tokens"], "<u2")[:r["n_tokens"]] for r in packed}
    *ids, _ = np.concatenate([pieces[o] for o in sorted(pieces)]).tolist()
    assert b"".join(tokens[i] for i in ids).decode() == text
