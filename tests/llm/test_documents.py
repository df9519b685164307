"""Operators that judge, score, mix, pack and archive single documents."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from plugscope.llm import licenses, mixing, packing, quality_model, quality_rules, secrets, warc
from tests.llm.license_texts import LICENSE_TEXTS
from tests.llm.rows import SCHEMA, rows, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def test_quality_measures(docs):
    want = Counter()
    for row in rows():
        text = row[1] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\f")]
        count = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if count[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        want[row[0], len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again),
             len(w) < 20 or 100 * len(again) > 30 * len(w)] += 1
    got = quality_rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert Counter(map(tuple, got)) == want
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_symbols_lie_far_from_their_language(spark):
    data = [(i, words(i, 120), "en") for i in range(60)]
    data += [(100 + i, re.sub(" ", "%%% ", words(i, 120)).upper(), "en") for i in range(3)]
    kept = quality_rules.judge_documents(spark.createDataFrame(data, "doc_id BIGINT, text STRING, lang STRING")).where("kept")
    assert {r["doc_id"] for r in kept.collect()} == set(range(60))


def test_rare_languages_are_judged_by_their_own(spark):
    # Made-up words in Cyrillic and Greek letters, each language under a thousandth of the documents.
    cyrillic, greek = (str.maketrans("abcdefghij", letters) for letters in ("абвгдежзий", "αβγδεζηθικ"))
    data = [(i, words(i, 120).translate(cyrillic), "ru") for i in range(11)]
    data += [(20, re.sub(" ", "%%% ", words(20, 120)).upper(), "ru"), (21, words(21, 120).translate(greek), "el")]
    schema = "doc_id BIGINT, text STRING, lang STRING"
    plain = spark.range(100, 13_100).selectExpr("id AS doc_id", f"'{words(1, 50)}' AS text", "'en' AS lang")
    judged = quality_rules.judge_documents(spark.createDataFrame(data, schema).union(plain))
    assert judged.columns[:3] == ["doc_id", "text", "lang"] and "_reference" not in judged.columns
    got = {r["doc_id"]: r for r in judged.where("doc_id < 100").collect()}
    assert {i for i, r in got.items() if r["kept"]} == {*range(11), 21}
    assert got[0]["class_distance"] is not None and got[21]["class_distance"] is got[21]["word_distance"] is None


def test_quality_model_on_rows_it_has_not_seen(spark):
    def text(i):  # made up: bad texts shout one word over and over
        return words(i, 80) if i % 3 else ("BUY " * 5 + words(i, 2).upper() + "!!! ") * 12
    data = spark.createDataFrame([(i, text(i), int(i % 3 > 0)) for i in range(240)], "doc_id BIGINT, text STRING, label INT")
    train = data.where("doc_id < 160")
    sample = quality_model.labelled_sample(train.drop("label"), train.select("doc_id", "label"), "doc_id", "text", "label")
    model = quality_model.QualityModel(sample)
    scored = quality_model.score_quality(data.where("doc_id >= 160"), model).collect()
    assert all((r["score"] >= 0.5) == (r["label"] == 1) for r in scored)
    odd = spark.createDataFrame(rows(), SCHEMA)
    result = quality_model.score_quality(odd, model)
    assert result.where("score BETWEEN 0 AND 1").count() == len(rows()) and dict(result.dtypes)["score"] == "double"
    assert quality_model.QualityModel(sample.limit(0)).score([b"text", b""]).tolist() == [0.5, 0.5]


def test_mixing_reaches_its_weights(spark, docs):
    data = [(i, words(i, 40), "abcd"[min(3, int(math.log2(1 + i % 15)))]) for i in range(3000)]
    table = spark.createDataFrame(data, "doc_id BIGINT, text STRING, source STRING")
    sizes = {i: -(-len(t) // 4) + 1 for i, t, _ in data}
    whole = Counter()
    for i, _, s in data:
        whole[s] += sizes[i]

    def tokens(**options):
        got = mixing.mix_sources(table, **options).collect()
        held = Counter()
        for r in got:
            held[r["source"]] += sizes[r["doc_id"]]
        return got, held

    got, held = tokens(max_repeats=3.0)
    assert {r["doc_id"] for r in got} == set(sizes)
    ratio = {s: held[s] / whole[s] for s in whole}
    assert min(ratio.values()) == pytest.approx(1, abs=0.03) and max(ratio.values()) == pytest.approx(3, abs=0.1)
    _, held = tokens(entropy=0.97, budget=60_000)
    shares = [n / sum(held.values()) for n in held.values()]
    assert sum(held.values()) == pytest.approx(60_000, rel=0.02)
    assert -sum(p * math.log(p) for p in shares) / math.log(4) == pytest.approx(0.97, abs=0.01)
    # Every block of the mix has each source at its weight, and passes differ in their order.
    got, held = tokens(max_repeats=3.0, block_tokens=20_000)
    blocks = defaultdict(Counter)
    for r in got:
        blocks[r["mix_block"]][r["source"]] += sizes[r["doc_id"]]
    assert len(blocks) == -(-sum(held.values()) // 20_000)
    for part in list(blocks.values())[:-1]:
        assert all(part[s] / sum(part.values()) == pytest.approx(held[s] / sum(held.values()), abs=0.08) for s in held)
    first, second = ({r["doc_id"]: r["mix_block"] for r in got if r["mix_pass"] == p} for p in (0, 1))
    pairs = [(i, j) for i, j in zip(sorted(second), sorted(second)[1:]) if first[i] == first[j]]
    assert 0 < sum(second[i] == second[j] for i, j in pairs) < len(pairs)
    odd = mixing.mix_sources(docs)
    assert {r["doc_id"] for r in odd.collect()} == {r[0] for r in rows()} and mixing.mix_sources(docs.limit(0)).count() == 0


def test_packed_documents_round_trip(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = {i: t for t, i in packing.load_ranks(vocabulary).items()}
    unique = docs.where("doc_id > 3")
    pieces = defaultdict(dict)
    for r in packing.pack_documents(unique, vocabulary, length=128).collect():
        ids, at = (np.frombuffer(r[c], "<u2") for c in ("tokens", "positions"))
        assert len(ids) == len(at) == 128 and (ids[r["n_tokens"]:] == len(tokens)).all()
        for doc, offset, a, b in zip(r["doc_ids"], r["doc_offsets"], r["cu_seqlens"], r["cu_seqlens"][1:]):
            assert at[a:b].tolist() == list(range(b - a))
            pieces[doc][offset] = ids[a:b]
    for row in rows():
        if row[0] is not None and row[0] > 3:
            *ids, end = np.concatenate([pieces[row[0]][o] for o in sorted(pieces[row[0]])]).tolist()
            assert end == len(tokens) and b"".join(tokens[i] for i in ids).decode() == (row[1] or "")
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_best_fit_fills_the_fullest_place():
    packed = packing.best_fit([5, 6, 4, 3, 2, 10], 10)
    assert sorted(sorted([5, 6, 4, 3, 2, 10][i] for i in row) for row in packed) == [[2, 3, 5], [4, 6], [10]]


def test_secrets(spark):
    # All credentials are made up for the test.
    hexes, key = "0123456789abcdef" * 2, "AKIA" + "QWERTYUIOP234567"
    text = f'é password = "hunter22" token: abc x Api_Key={key} {hexes} qZ8vT3xKp9LmW2rYb6NcJ5dH {words(5, 6).replace(" ", "")}'
    data = [(1, text), (2, None), (3, ""), (None, "token=token: abcdefgh")] + [(10 + i, words(i, 20).replace(" ", "")) for i in range(400)]
    got = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(spark.createDataFrame(data, "doc_id BIGINT, text STRING")).collect()}
    found = [(secrets.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in got[1]]
    assert found == [("assign", 'password = "hunter22'), ("assign", f"Api_Key={key}"), ("access", key), ("hex", hexes),
                     ("random", "qZ8vT3xKp9LmW2rYb6NcJ5dH")]
    assert got[2] == got[3] == got[None] == []
    assert not any(got[10 + i] for i in range(400))


def test_random_keys_are_found_whatever_else_the_table_holds(spark):
    # Random keys made up for the test, of 16 and 20 characters; and long ordinary names.
    r = random.Random(3)
    alphabets = {"mixed": string.ascii_letters + string.digits, "upper": string.ascii_uppercase + string.digits}
    keys = {(name, n, i): "".join(r.choices(letters, k=n)) for name, letters in alphabets.items() for n in (16, 20) for i in range(250)}
    names = ["internationalization", "MAX_CONNECTIONS_PER_HOST", "usr/local/lib/python3/site-packages", "=" * 40, "a" * 30,
             "Geschwindigkeitsbegrenzung", "2024-01-15-some-title", "1234567890123456", "getElementsByTagName"]
    texts = [f"{kind}:{n}: {key} " for (kind, n, _), key in keys.items()] + names
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {r["doc_id"] for r in secrets.find_secrets(table).where("size(spans) > 0").collect()}
    caught = Counter(key[:2] for i, key in enumerate(keys) if i in found)
    assert all(caught[kind, 20] >= 225 and caught[kind, 16] >= 200 for kind in alphabets), caught
    # Of the names only the long hex string counts, as one by its pattern.
    assert [texts[i] for i in found if i >= len(keys)] == ["a" * 30]
    alone = secrets.find_secrets(table.where("doc_id < 20")).where("size(spans) > 0").collect()
    assert {r["doc_id"] for r in alone} == {i for i in found if i < 20}


def test_secrets_in_a_long_text(spark):
    # Many made-up credentials in one text: every place must be right beyond the first few hundred.
    parts = [f"token={i:06d}abcdef" if i % 3 else f"qZ8vT3xKp9LmW2rYb6Nc{i:04d}" for i in range(700)]
    text = " é ".join(parts)
    want = [(m.start(), 0 if m[0].startswith("token") else 3, m.end()) for m in re.finditer(r"[^ é]+", text)]
    docs = spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")
    samples = spark.createDataFrame([(p, True) for p in parts[::3]] + [(words(i, 9).replace(" ", ""), False) for i in range(200)],
                                    "text STRING, is_random BOOLEAN")
    assert [tuple(s) for s in secrets.find_secrets(docs, samples=samples).first()["spans"]] == want


def test_archive_round_trip(spark, tmp_path):
    pages = [(3, "http://a/3", "<p>é</p>"), (1, "http://a/1", "WARC/1.1\r\n\r\n"), (5, None, "<p>é</p>"), (7, "u\r\nX: y", None), (8, "", ""),
             (None, "n", "lone")]
    path = f"{tmp_path}/archive"
    warc.write_archive(spark.createDataFrame(pages, "page_id INT, url STRING, html STRING"), path, compression="gzip")
    warc.register(spark)
    records = spark.read.format("warc").load(path)
    got = {r["record_id"].removeprefix(warc.RECORD): r for r in records.collect()}
    assert {k: r["record_type"] for k, r in got.items()} == {
        "3": "response", "1": "response", "5": "revisit", "7": "response", "8": "revisit", "": "response"}
    assert got["5"]["refers_to"] == warc.RECORD + "3" and got["5"]["payload_bytes"] == len("<p>é</p>".encode())
    assert bytes(got["1"]["payload"]).decode() == pages[1][2] and got["7"]["target_uri"] == "uX: y"
    for r in got.values():
        if r["payload"] is not None:
            assert r["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode()
    revisits = records.where("record_type = 'revisit' AND target_uri = ''")
    assert [r["record_id"] for r in revisits.collect()] == [warc.RECORD + "8"]
    assert spark.read.format("warc").option("payload", "false").load(path).where("payload IS NOT NULL").count() == 0


def test_license_notices(spark):
    texts = [words(1, 30) + "\nReleased under the MIT license", "LICENSED under the Apache License, version 2.0 " + words(2, 4),
             "The general public has a license to work under version 3 of " + words(3, 10), None, ""] + [words(i, 50) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    found = {r["doc_id"]: r["notices"] for r in licenses.find_notices(docs, licenses.train_on(docs)).collect()}
    assert [n["family"] for n in found[0]] == ["MIT"] and found[0][0]["line"] == 1
    assert [n["family"] for n in found[1]] == ["Apache"]
    assert not any(found[i] for i in range(2, len(texts)))


def test_license_notices_wherever_lines_break(spark):
    mit, apache = "released under the MIT license", "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance"
    texts = [f"{words(1, n)} {mit} {words(2, 60)}" for n in range(40, 50)]
    texts += [words(3, 70) + "\nThis file is released under the\nMIT License.\n" + words(4, 70), words(5, 9) + " of\n" + apache,
              f"{words(6, 70)} SPDX-License-Identifier: MIT {words(7, 70)}", "released under the\nMIT license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    model = licenses.train_on(spark.createDataFrame([(words(i, 50),) for i in range(20)], "text STRING"))
    found = {r["doc_id"]: [(n["line"], n["family"]) for n in r["notices"]] for r in licenses.find_notices(docs, model).collect()}
    assert found == {**{i: [(0, "MIT")] for i in range(10)}, 10: [(1, "MIT")], 11: [(1, "Apache")], 12: [(0, "MIT")], 13: [(0, "MIT")]}


@pytest.fixture(scope="module")
def notice_model():
    return licenses.NoticeModel([words(i, 48).encode().split() for i in range(200)])


def test_other_licenses_name_no_family(spark, notice_model):
    names = ["Example Company License", "PHP License, version 3.01", "Python Software Foundation License", "Ruby License",
             "Vim License", "OpenSSL License", "NCSA Open Source License", "Zope Public License, Version 2.1",
             "Q Public License, Version 1.0", "Sleepycat License", "European Union Public Licence", "Intel Open Source License"]
    starts = ["Licensed under the", "Released under the", "Distributed under the terms of the", "This work is licensed under the"]
    texts = [f"{words(i, 20)}\n{start} {name}.\n{words(i + 50, 20)}" for i, name in enumerate(names) for start in starts]
    docs = spark.createDataFrame([(t,) for t in texts], "text STRING")
    found = licenses.find_notices(docs, notice_model).where("size(notices) > 0")
    assert [(r["text"].split("\n")[1], r["notices"][0]["family"]) for r in found.collect()] == []


def test_every_paragraph_of_short_license_texts(spark, notice_model):
    rows = [(family, n, p) for family, text in LICENSE_TEXTS.items() for n, p in enumerate(text.strip().split("\n\n"))]
    docs = spark.createDataFrame(rows, "family STRING, n INT, text STRING")
    found = licenses.find_notices(docs, notice_model).collect()
    assert {(r["family"], r["n"]): {n["family"] for n in r["notices"]} for r in found} == {(f, n): {f} for f, n, _ in rows}


def test_license_families():
    model = licenses.NoticeModel([words(i, 48).encode().split() for i in range(200)])
    texts = {
        "This library is distributed under the GNU Lesser General Public License": "LGPL",
        "You can redistribute it under the terms of the GNU Affero General Public License": "AGPL",
        "You can redistribute it under the terms of the GNU General Public License": "GPL",
        "This data is released under CC0 1.0 Universal": "CC0", "The code is released under the ISC license": "ISC",
        "This is free and unencumbered software released into the public domain": "Unlicense",
        "made available under the terms of the Eclipse Public License": "EPL",
        "Distributed under the Boost Software License": "Boost", "The code is released under the MIT license": "MIT"}
    pieces = [licenses.words_of(t.encode()) for t in texts]
    best = model.probabilities(pieces).argmax(axis=1)
    assert [licenses.FAMILIES[f] for f in best] == list(texts.values())
    assert all(model.likeness(f, piece) >= 0.5 for f, piece in zip(best, pieces))
    for family, notices in licenses.NOTICES.items():
        chances = model.probabilities([licenses.words_of(n.encode()) for n in notices])
        assert {licenses.FAMILIES[f] for f in chances.argmax(axis=1)} == {family}
