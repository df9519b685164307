"""Secrets in texts: fixed patterns, and strings that look random.

Three patterns find assignments of credentials, access keys and long hex
strings.  Beyond them, two character Markov models, one of random strings and
one of ordinary identifiers, judge every long token: a token is a secret when
the random model explains it far better.  Patterns, models and scores are
built-in functions throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugscope.llm.common import read_corpus

#: Patterns by kind, in report order: the pattern, the group whose length
#: counts and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
KINDS = [*PATTERNS, "random"]
#: Words one of which a text must hold (lower-cased or as it is) for a pattern to be tried.
HINTS = {"assign": ["passw", "secret", "token", "api"], "access": ["AKIA"]}

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
#: Labelled samples of each class that train the models.
SAMPLES = 20_000
#: Ordinary words, of which made-up identifiers consist.
WORDS = """
access account action address admin album amount answer archive area article author background balance base
batch block board body book border branch browser buffer build button cache calendar camera campaign category
center change chapter check city class client cloud code collection color column comment company config contact
content context control cookie copy country course current customer data date default delete design detail
device direction document domain download edit element email employee engine entry error event example export
family feature field file filter folder footer form format frame function gallery game group guide handler
header health height help history home house image import index info input item journal keyword label language
layout length level library license limit link list local location login machine manager market member memory
menu message method mobile model module month music name network news node number object office option order
output package page parent people phone photo picture plan player plugin policy position price
"""
STATES = len(ALPHABET) + 1
#: Matches of a text handled together, lest the work grow with the square of their number.
CHUNK = 256
PLACED = "array<struct<start:int,text:string,counted:string>>"


def _matches(text: Column, kind: str, group: int) -> Column:
    found = F.regexp_extract_all(text, F.lit(PATTERNS[kind][0]), F.lit(group))
    hints = HINTS.get(kind)
    if not hints:
        return found
    searched = F.lower(text) if kind == "assign" else text
    some = F.lit(False)
    for hint in hints:
        some |= F.contains(searched, F.lit(hint))
    return F.when(some, found).otherwise(F.array().cast("array<string>"))


def _using(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once for all its mentions."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """An array cut into arrays of CHUNK elements."""
    return F.when(F.size(items) > 0, F.transform(
        F.sequence(F.lit(1), F.size(items), F.lit(CHUNK)), lambda at: F.slice(items, at, CHUNK))).otherwise(F.array(items))


def _placed(text: Column, pattern: str, found: Column, counted: Column) -> Column:
    """(start, text, counted) of each match: what lies between the matches gives
    their places."""
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    none = F.array().cast(PLACED)

    def step(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["between"])
        here = F.struct(start.alias("start"), m["found"].alias("text"), m["counted"].alias("counted"))
        return F.struct((start + F.length(m["found"])).alias("at"), F.concat(done["all"], F.array(here)).alias("all"))

    def chunk_step(done: Column, chunk: Column) -> Column:
        return F.aggregate(chunk, F.struct(done["at"].alias("at"), none.alias("all")), step, lambda part: F.struct(
            part["at"].alias("at"), F.concat(done["all"], F.array(part["all"])).alias("all")))

    def placed(matches: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{PLACED}>").alias("all"))
        return F.aggregate(_chunks(matches), begin, chunk_step, lambda done: F.flatten(done["all"]))

    zipped = F.arrays_zip(between.alias("between"), found.alias("found"), counted.alias("counted"))
    return F.when(F.size(found) > 0, _using(zipped, placed)).otherwise(none)


def _apart(tokens: Column, base: Column) -> Column:
    """The tokens that overlap no pattern match; both are in order of their starts."""
    def overlap(b: Column, first: Column, last: Column) -> Column:
        return (b["start"] < last["start"] + F.length(last["text"])) & (first["start"] < b["end"])

    near = F.transform(_chunks(tokens), lambda chunk: F.struct(chunk.alias("tokens"), F.filter(
        base, lambda b: overlap(b, F.get(chunk, F.lit(0)), F.get(chunk, F.size(chunk) - 1))).alias("base")))
    return F.flatten(F.transform(near, lambda c: F.filter(
        c["tokens"], lambda t: ~F.exists(c["base"], lambda b: overlap(b, t, t)))))


def _spans(text: Column, number: int, kind: str) -> Column:
    """The matches of a pattern that are long enough, as (start, kind, end, value)."""
    pattern, _, least = PATTERNS[kind]
    placed = _placed(text, pattern, F.col(kind), F.col("value" if kind == "assign" else kind))
    return F.transform(F.filter(placed, lambda m: F.length(m["counted"]) >= least), lambda m: F.struct(
        m["start"].alias("start"), F.lit(number).alias("kind"), (m["start"] + F.length(m["text"])).alias("end"),
        m["counted"].alias("value")))


def pattern_matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, base, tokens): the pattern matches as (start, kind, end, value), and
    the long tokens outside them as (start, text)."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("t"))
    text = F.col("t")
    rows = rows.select("id", "t", F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)).alias("token"),
                       _matches(text, "assign", 0).alias("assign"), _matches(text, "assign", 2).alias("value"),
                       _matches(text, "access", 0).alias("access"), _matches(text, "hex", 0).alias("hex"))
    places = [_spans(text, number, kind) for number, kind in enumerate(PATTERNS)]
    rows = rows.select("id", F.array_sort(F.concat(*places)).alias("base"),
                       _placed(text, TOKEN, F.col("token"), F.col("token")).alias("tokens"))
    apart = _apart(F.col("tokens"), F.col("base"))
    return rows.select("id", "base", F.transform(apart, lambda t: F.struct(t["start"], t["text"])).alias("tokens"))


def labelled_samples(spark: SparkSession) -> DataFrame:
    """(text, is_random): SAMPLES ordinary strings, most of them words of WORDS and
    numbers joined as in names, paths and settings, and as many random ones.

    They are the same for every corpus, so a key is found or not whatever else a
    table holds.
    """
    words = F.split(F.lit(WORDS), r"\s+")

    def word(n: int) -> Column:
        return F.element_at(words, (F.pmod(F.xxhash64("id", F.lit(n)), F.size(words)) + 1).cast("int"))

    def number(n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(n)), F.lit(10) ** (1 + F.pmod("id", F.lit(4)))).cast("bigint").cast("string")

    a, b, c = (word(n) for n in range(3))
    digest = F.rtrim(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit("="))
    # Letters of one case in any order stand for words of all languages, and a
    # repeated character for rulers and masks.
    letters = F.substring(F.translate(F.lower(digest), "0123456789+/", "etaoinshrdlu"), 1, 24)
    styles = [F.concat_ws("_", a, b, c), F.concat_ws("-", a, b, c), F.concat_ws("/", a, b, c), F.concat(a, b, c),
              F.concat(a, F.initcap(b), F.initcap(c)), F.concat(F.initcap(a), F.initcap(b), F.initcap(c)),
              F.upper(F.concat_ws("_", a, b, c)), F.concat(a, F.lit("="), b, F.lit("-"), number(3)),
              F.concat_ws("/", a, number(3), number(4), b), F.concat_ws("-", number(3), number(4), number(5), a),
              F.concat(a, number(3), F.lit("_"), b), F.concat(number(3), number(4), number(5), number(6)),
              letters, letters, F.upper(letters), F.repeat(F.substring(F.lit(ALPHABET), F.pmod("id", F.lit(len(ALPHABET))) + 1, F.lit(1)), F.lit(16))]
    ordinary = F.element_at(F.array(*styles), (F.pmod(F.xxhash64("id"), F.lit(len(styles))) + 1).cast("int"))
    rows = spark.range(SAMPLES)
    return (rows.select(ordinary.alias("text"), F.lit(False).alias("is_random"))
            .union(rows.select(digest, F.lit(True))))


def _state(text: Column, at: Column) -> Column:
    return F.instr(F.lit(ALPHABET), F.substring(text, at, F.lit(1)))


def train_ratio_table(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random over ordinary) of all character pairs.

    ``samples``: (text, is_random).  Every pair has one count to begin with.
    The table has STATES * STATES entries whatever the samples.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("text") - 1)).alias("at")
    pairs = samples.where(F.length("text") > 1).select("text", "is_random", at).select(
        "is_random", _state(F.col("text"), F.col("at")).alias("a"), _state(F.col("text"), F.col("at") + 1).alias("b"))
    counts = [[[1.0] * STATES for _ in range(STATES)] for _ in range(2)]
    for r in pairs.groupBy("is_random", "a", "b").count().collect():
        counts[r["is_random"]][r["a"]][r["b"]] += r["count"]
    return [math.log(counts[1][a][b] / sum(counts[1][a])) - math.log(counts[0][a][b] / sum(counts[0][a]))
            for a in range(STATES) for b in range(STATES)]


def log_ratio(text: Column, table: list[float]) -> Column:
    """How much better the random model explains ``text``, as a natural logarithm."""
    ratios = F.split(F.lit(",".join(f"{x:.5f}" for x in table)), ",").cast("array<double>")
    return F.aggregate(F.sequence(F.lit(1), F.length(text) - 1), F.lit(0.0), lambda total, at: total + F.element_at(
        ratios, _state(text, at) * STATES + _state(text, at + 1) + 1))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: DataFrame | None = None,
                 least_ratio: float = math.log(1000)) -> DataFrame:
    """(id, spans) for every row of ``docs``; spans are (start, kind, end) in characters.

    ``kind`` is a place in KINDS.  Pattern matches always stay; a long token outside
    them is added when the models' log ratio reaches ``least_ratio``.  ``samples``
    (text, is_random) trains the models instead of :func:`labelled_samples`.  Null and empty texts have no
    spans.  Repeated rows and null ids are reported as they come.
    """
    found = pattern_matches(docs, id_col, text_col)
    table = train_ratio_table(labelled_samples(docs.sparkSession) if samples is None else samples)
    judged = F.filter("tokens", lambda t: log_ratio(t["text"], table) >= least_ratio)
    more = F.transform(judged, lambda t: F.struct(t["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"),
                                                  (t["start"] + F.length(t["text"])).alias("end")))
    base = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"), b["end"].alias("end")))
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat(base, more)).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: matches by pattern, a digest of them, and all secret spans."""
    found = find_secrets(read_corpus(spark, root, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
