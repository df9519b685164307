"""Small made-up documents with the odd rows every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, score STRING, n_words STRING, items STRING"


def words(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n))


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, repeats within a text, nulls in
    every column, repeated rows and ids, empty, blank and long texts."""
    shared = words(99, 90)
    texts = [words(i, 60 + 10 * i) for i in range(12)]
    texts += [texts[3], texts[4] + " more", texts[5].upper(), shared + "\n" + words(50, 30), words(51, 30) + "\n" + shared,
              shared + " x " + shared, "", "   \n\t ", None, "é" * 500, "ab " * 700, words(7, 9000), "one two three"]
    out = [(i, t, ["en", "de", None][i % 3], ["a", "a", "b", None][i % 4], "s", "n", "i") for i, t in enumerate(texts)]
    return [*out, out[2], (None, texts[6], None, None, None, None, None), (None, None, "en", "b", None, None, None),
            (3, "another text under a used number " + words(60, 40), "en", "a", "s", "n", "i")]
