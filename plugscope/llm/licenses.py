"""Licence notices in texts.

A logistic regression over word pairs and single words assigns every line,
and every passage with the wording of a notice wherever its lines break, to a
licence family or to none.  It is trained on the wording of
common notices, varied, against ordinary paragraphs of the corpus, and its
probabilities are calibrated on examples kept aside.  Notices of licences outside
the families are examples of none.  A prediction counts only if the line or passage
also shares enough of its wording with that family's notices, with something in it
that no other licence says.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import annotated, read_corpus, utf8
from plugscope.llm.decontaminate import words_of

#: Usual wording of notices by licence family, and sentences of the shorter licences themselves.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
        "SPDX-License-Identifier: Apache-2.0"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD License.", "Use of this source code is governed by a BSD-style license.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": [
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 3.0.", "Licensed under CC BY.",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "This work is licensed under a Creative Commons Attribution License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
        "The GNU General Public License is intended to guarantee your freedom to share and change all versions of a program",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY",
        "SPDX-License-Identifier: MIT"],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "CC0": [
        "Released under CC0 1.0 Universal.", "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "SPDX-License-Identifier: CC0-1.0"],
    "ISC": [
        "Released under the ISC License.", "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
        "SPDX-License-Identifier: ISC"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.", "Released under the Unlicense.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "the author or authors of this software dedicate any and all copyright interest in the software to the public domain.",
        "We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors.",
        "IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY",
        "SPDX-License-Identifier: Unlicense"],
    "EPL": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "SPDX-License-Identifier: EPL-2.0"],
    "Boost": [
        "Distributed under the Boost Software License, Version 1.0.", "Licensed under the Boost Software License.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so",
        "The copyright notices in the Software and this entire statement, including the above license grant, this restriction and the following disclaimer, must be included in all copies of the Software",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY",
        "SPDX-License-Identifier: BSL-1.0"],
}
#: Notices of licences outside the families: what they say names no family.
OTHERS = [
    "Licensed under the Artistic License, Version 2.0.", "Released under the zlib License.",
    "Distributed under the Common Development and Distribution License, Version 1.0.",
    "This work is licensed under the SIL Open Font License, version 1.1.", "Released under the PostgreSQL License.",
    "Licensed under a commercial license.", "Use of this software is governed by a proprietary license.",
    "This program and the accompanying materials are made available under the terms of the Common Public License",
    "This file is subject to the terms of the Microsoft Public License, v. 1.0.",
    "You can redistribute it and/or modify it under the terms of the Academic Free License, version 3.0",
    "This source code is distributed under the terms of the Open Software License", "SPDX-License-Identifier: Zlib"]
FAMILIES = [None, *NOTICES]
#: Words of a piece; longer lines are judged piece by piece.
PIECE = 48
#: Words on either side that are judged along with a passage.
AROUND = 4
#: Ordinary paragraphs to train on at most, and variations of each notice.
ORDINARY, VARIATIONS = 4_000, 40


def words_and_lines(text: bytes) -> tuple[list[bytes], list[tuple[int, int, int]]]:
    """All words, and (first word, end, line number) of each line or part of one.

    An empty word stands for a line without words, where a paragraph ends.
    """
    words: list[bytes] = []
    pieces = []
    for number, line in enumerate(text.split(b"\n")):
        first = len(words)
        words += words_of(line) or [b""]
        if words[first]:
            pieces += [(at, min(at + PIECE, len(words)), number) for at in range(first, len(words), PIECE)]
    return words, pieces


def _pairs(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(pairwise([b"", *words]))


class NoticeModel:
    """Word-pair regression over licence families; family 0 is none."""

    def __init__(self, ordinary: list[list[bytes]], seed: int = 5):
        random = np.random.default_rng(seed)
        notices = [(f, words_of(n.encode())) for f, name in enumerate(FAMILIES) if name for n in NOTICES[name]]
        self.templates = [set().union(*(_pairs(w) for g, w in notices if g == f)) for f in range(len(FAMILIES))]
        others = [words_of(n.encode()) for n in OTHERS]
        said = Counter(pair for template in self.templates for pair in template)
        said.update(pair for words in others for pair in 2 * list(_pairs(words)))
        #: Word pairs that tell a family from all other licences.
        self.own = [{pair for pair in template if said[pair] == 1} for template in self.templates]
        self.whole = [[b" %b " % b" ".join(w) for g, w in notices if g == f] for f in range(len(FAMILIES))]
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, words in notices for w in words}), 1)}
        self.base = len(self.numbers) + 1
        pairs = sorted({self.numbers[a] * self.base + self.numbers[b] for _, words in notices for a, b in pairwise(words)})
        self.pairs = np.array(pairs, np.int64)
        filler = [w for words in ordinary[:200] for w in words] or [b"text"]
        samples = [(0, words) for words in ordinary if max(self.likeness(f, words) for f in range(1, len(FAMILIES))) < 0.5]
        for family, words in [*notices, *((0, words) for words in others)]:
            for _ in range(VARIATIONS):
                kept = [w for w in words if random.random() > 0.1]
                around = random.choice(len(filler), random.integers(0, 6))
                samples.append((family, [*kept, *(filler[i] for i in around)]))
        x = self.features([words for _, words in samples])
        y = np.eye(len(FAMILIES))[[f for f, _ in samples]]
        aside = random.random(len(samples)) < 0.2
        self.weights = np.zeros((x.shape[1], y.shape[1]))
        speed = np.zeros_like(self.weights)
        seen, answers = x[~aside], y[~aside]
        for _ in range(300):
            slope = seen.T @ (_softmax(seen @ self.weights) - answers) / len(seen) + 1e-5 * self.weights
            speed = 0.9 * speed - 2.0 * slope
            self.weights += speed
        margins, right = x[aside] @ self.weights, y[aside].astype(bool)
        self.heat = min(np.geomspace(0.1, 10, 60), key=lambda t: -np.log(_softmax(margins / t)[right] + 1e-12).sum())

    def features(self, pieces: list[list[bytes]]) -> np.ndarray:
        """Shares of known words and pairs of each piece, and a constant."""
        x = np.zeros((len(pieces), self.base + len(self.pairs)))
        x[:, 0] = 1
        for row, words in zip(x, pieces):
            ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
            np.add.at(row, ids[ids > 0], 1 / np.sqrt(len(ids)))
            np.add.at(row, self.base + self._known_pairs(ids)[1], 1 / np.sqrt(len(ids)))
        return x

    def _known_pairs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = np.where((ids[:-1] > 0) & (ids[1:] > 0), ids[:-1] * self.base + ids[1:], 0)
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        found = np.flatnonzero(self.pairs[at] == codes)
        return found, at[found]

    def passages(self, words: list[bytes]) -> list[tuple[int, int]]:
        """(first word, end) of every run of three or more word pairs from notices."""
        at = self._known_pairs(np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words)))[0]
        runs = np.split(at, np.flatnonzero(np.diff(at) != 1) + 1)
        return [(int(run[0]), int(run[-1]) + 2) for run in runs if len(run) >= 3]

    def probabilities(self, pieces: list[list[bytes]]) -> np.ndarray:
        """Of every family for every piece; the weights are summed word by word."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.fromiter((self.numbers.get(w, 0) for words in pieces for w in (*words, b"")), np.int64, int(sizes.sum()) + len(sizes))
        piece = np.repeat(np.arange(len(sizes)), sizes + 1)
        known = np.flatnonzero(ids)
        first, pair = self._known_pairs(ids)
        margins = np.zeros((len(sizes), len(FAMILIES)))
        for f in range(len(FAMILIES)):
            margins[:, f] = (np.bincount(piece[known], self.weights[ids[known], f], len(sizes))
                             + np.bincount(piece[first], self.weights[self.base + pair, f], len(sizes)))
        return _softmax((margins / np.sqrt(np.maximum(sizes, 1))[:, None] + self.weights[0]) / self.heat)

    def likeness(self, family: int, words: list[bytes]) -> float:
        """The longest run of wording shared with the family's notices, as a share
        of the piece's or of eight word pairs, whichever is less; 1 with a whole notice.
        A run counts if it has a word pair that only this family's notices have."""
        text = b" %b " % b" ".join(words)
        if any(notice in text for notice in self.whole[family]):
            return 1.0
        longest = run = 0
        telling = False
        for pair in pairwise([b"", *words]):
            shared = pair in self.templates[family]
            run, telling = run + shared if shared else 0, shared and (telling or pair in self.own[family])
            if telling:
                longest = max(longest, run)
        return min(1.0, longest / max(3, min(8, len(words))))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_on(docs: DataFrame, text_col: str = "text") -> NoticeModel:
    """A model that has seen about ORDINARY paragraphs of the corpus at most, chosen by hash."""
    lines = docs.select(F.explode(F.split(F.col(text_col), "\n")).alias("line")).where(F.length("line").between(1, 2_000))
    share = ORDINARY / max(ORDINARY, lines.count())
    some = F.pmod(F.xxhash64("line"), F.lit(1 << 40)) < int(share * (1 << 40))
    chosen = lines.where(some).select(utf8("line").alias("line")).distinct().orderBy("line")
    return NoticeModel([words[:PIECE] for r in chosen.collect() if (words := words_of(bytes(r["line"])))])


NOTICE = "notices ARRAY<STRUCT<line: BIGINT, family: STRING, probability: DOUBLE, likeness: DOUBLE>>, n_paragraphs BIGINT"


def merged(found: list[tuple]) -> list[dict]:
    """The notices in order, those of a family that share words as one.

    ``found``: (first word, end, line, family, probability, likeness).
    """
    notices: list[dict] = []
    last: dict[int, tuple[int, dict]] = {}
    for first, end, line, family, probability, likeness in sorted(found):
        reached, notice = last.get(family, (0, {}))
        if first < reached:
            notice.update(probability=max(notice["probability"], probability), likeness=max(notice["likeness"], likeness))
        else:
            notice = {"line": line, "family": FAMILIES[family], "probability": probability, "likeness": likeness}
            notices.append(notice)
        last[family] = max(reached, end), notice
    return notices


def find_notices(docs: DataFrame, model: NoticeModel, text_col: str = "text", least_probability: float = 0.5,
                 least_likeness: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the licence notices of each text.

    ``line`` counts from 0 and is the one where the notice begins.  A notice needs both the probability and the
    likeness to its family's wording.  Null and empty texts have none; repeated rows each have their own.
    """
    def measure(texts: list[bytes]) -> list[pa.Array]:
        flat, lines = [], []
        for d, text in enumerate(texts):
            words, pieces = words_and_lines(text)
            lines.append(pieces)
            passages = model.passages(words)
            for first, end, _ in pieces:
                # A line that is only part of a passage is judged with the passage.
                low, high = passages[bisect_right(passages, first, key=itemgetter(0)) - 1] if passages else (0, 0)
                if not (low <= first and end <= high and end - first < high - low):
                    flat.append((d, first, words[first:end], 0, end - first))
            for first, end in passages:
                low = max(0, first - AROUND)
                flat.append((d, first, words[low:end + AROUND], first - low, end - low))
        found: list[list[tuple]] = [[] for _ in texts]
        for low in range(0, len(flat), 1 << 15):
            part = flat[low:low + (1 << 15)]
            chances = model.probabilities([words for _, _, words, _, _ in part])
            best = chances.argmax(axis=1)
            for i in np.flatnonzero((best > 0) & (chances.max(axis=1) >= least_probability)):
                (d, first, words, start, end), f = part[i], int(best[i])
                if (likeness := model.likeness(f, words)) >= least_likeness:
                    last = first + end - start
                    # A common word before the notice may have joined its run.
                    first += next((at for at, w in enumerate(words[start:end]) if (b"", w) in model.templates[f]), 0)
                    line = lines[d][bisect_right(lines[d], first, key=itemgetter(0)) - 1][2]
                    found[d].append((first, last, line, f, float(chances[i, f]), likeness))
        kind = pa.list_(pa.struct([("line", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("likeness", pa.float64())]))
        return [pa.array([merged(own) for own in found], kind), pa.array([len(own) for own in lines], pa.int64())]

    return annotated(docs, text_col, measure, NOTICE, keep)


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its licence families, notices and number of paragraphs."""
    docs = read_corpus(spark, root, "documents")
    found = find_notices(docs, train_on(docs), keep=["doc_id"])
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices", "n_paragraphs")
