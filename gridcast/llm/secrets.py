"""Secrets in texts: known forms, and other tokens that look drawn at random, as columns of Spark functions only.

A token that mixes letters and digits is read in the narrowest encoding that fits it (hexadecimal, base 32, base 36,
base 64).  Three tests ask whether its symbols can be uniform random draws: a chi-squared test of their counts, a runs test
about the middle of the alphabet, and lag-one serial correlation.  Tokens of one length class are judged together: those
whose randomness is refuted, at a controlled share of false refutations (Benjamini-Hochberg), are dropped as ordinary
writing, and the rest are reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.common import fresh, read

# Kinds in the order in which spans that start together are listed, with their patterns.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The last letter of a name before its sign.
ASSIGN_SIGN = r"""(?i)[dtny]["']?\x20*[:=]"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
# Alphabets by the pattern of the tokens they fit, narrowest first.
LETTERS, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = (("^[0-9a-f]+$", DIGITS + "abcdef"), ("^[0-9A-F]+$", DIGITS + "ABCDEF"), ("^[A-Z2-7]+=*$", UPPER + "234567"),
             ("^[a-z0-9]+$", DIGITS + LETTERS), ("^[A-Z0-9]+$", DIGITS + UPPER), ("", UPPER + LETTERS + DIGITS + "+/"))
SPAN = "array<struct<start:int,kind:int,end:int,word:string>>"
BINS = 400


def located(text: Column, pattern: str, kind: int, group: int = 0, sign: str = "") -> Column:
    """Matches of ``pattern`` from left to right with their positions in characters, and the text of ``group``.

    ``sign`` is a cheaper pattern that every text with a match holds.
    """
    none = F.expr(f"CAST(array() AS {SPAN})")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    words = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(hits, F.length).alias("size"), words.alias("word"))
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(done: Column, x: Column) -> Column:
        first = done["at"] + x["gap"]
        end = first + x["size"]
        span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["word"].alias("word"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # The last gap has no match after it.
    found = F.aggregate(F.filter(parts, lambda x: x["size"].isNotNull()), start, add, lambda done: done["spans"])
    return F.when(text.rlike(sign or pattern), found).otherwise(none)


def known(text: Column) -> Column:
    """Spans of assigned values of eight characters or more, access keys and long hexadecimal numbers."""
    assigned = F.filter(located(text, ASSIGN, 0, 2, ASSIGN_SIGN), lambda s: F.length(s["word"]) >= 8)
    return F.concat(assigned, located(text, ACCESS, 1), located(text, HEX, 2))


def tail(z: Column) -> Column:
    """Upper tail of the normal distribution (Abramowitz and Stegun 26.2.17), for either sign of ``z``."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    upper = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, upper).otherwise(1 - upper)


def randomness(token: Column) -> Column:
    """The probability that uniform random symbols look as uneven as ``token`` in the worst of the three tests."""
    alphabet = F.coalesce(*[F.when(token.rlike(p), F.lit(a)) for p, a in ALPHABETS[:-1]], F.lit(ALPHABETS[-1][1]))
    plain = F.translate(F.rtrim(F.translate(token, "=", " ")), "-_ ", "+/+")
    facts = F.struct(F.transform(F.split(plain, ""), lambda c: F.call_function("locate", c, alphabet).cast("double")).alias("x"),
                     F.length(alphabet).cast("double").alias("k"))

    def tests(f: Column) -> Column:
        x, k, n = f["x"], f["k"], F.size(f["x"]).cast("double")
        squares = F.aggregate(F.array_distinct(x), F.lit(0.0), lambda t, v: t + F.pow(F.size(F.filter(x, lambda y: y == v)).cast("double"), 2.0))
        free = k - 1
        chi = (F.cbrt((k / n * squares - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        mean = (k + 1) / 2
        above = F.size(F.filter(x, lambda y: y > mean)).cast("double")
        steps = F.arrays_zip(F.slice(x, F.lit(1), F.size(x) - 1).alias("a"), F.slice(x, F.lit(2), F.size(x) - 1).alias("b"))
        runs = 1.0 + F.size(F.filter(steps, lambda s: (s["a"] > mean) != (s["b"] > mean)))
        expected = 2 * above * (n - above) / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
        product = F.aggregate(steps, F.lit(0.0), lambda t, s: t + (s["a"] - mean) * (s["b"] - mean))
        power = F.aggregate(x, F.lit(0.0), lambda t, v: t + (v - mean) * (v - mean))
        serial = F.abs(product / F.greatest(power, F.lit(1.0)) * F.sqrt(n))
        return F.least(F.lit(1.0), 3 * F.least(tail(chi), 2 * tail(F.abs((runs - expected) / spread)), 2 * tail(serial)))

    return F.element_at(F.transform(F.array(facts), tests), 1)


def length_class(size: Column) -> Column:
    return F.least(F.floor(F.log2(size.cast("double"))), F.lit(12)).cast("int")


def candidates(text: Column) -> Column:
    """Spans of long tokens of letters and digits; where base spans lie is not looked at here."""
    return F.filter(located(text, TOKEN, 3, sign="[0-9]"), lambda s: s["word"].rlike("[0-9]") & s["word"].rlike("[A-Za-z]"))


def refuted(docs: DataFrame, share: float = 0.05) -> dict[int, float]:
    """Per length class, the largest probability at which a token's randomness counts as refuted.

    Ranks of probabilities come from their counts in bins of equal ratio, so nothing is sorted globally; the result has at
    most a dozen entries.
    """
    tokens = docs.select(F.explode(candidates(F.col("text"))).alias("s")).select(
        length_class(F.length("s.word")).alias("size"), randomness(F.col("s.word")).alias("p"))
    bins = tokens.groupBy("size", F.least(F.floor(-10 * F.log10(F.greatest("p", F.lit(1e-39)))), F.lit(BINS - 1)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    of = Window.partitionBy("size")
    ranked = (bins.withColumn("rank", F.sum("n").over(of.orderBy(F.desc("bin")))).withColumn("all", F.sum("n").over(of))
              .withColumn("p", F.pow(F.lit(10.0), -F.col("bin") / 10)))
    return {r.size: r.p for r in ranked.filter(F.col("p") <= share * F.col("rank") / F.col("all")).groupBy("size").agg(F.max("p").alias("p")).collect()}


def all_spans(text: Column, limits: dict[int, float]) -> Column:
    """Known spans and random tokens that touch none of them, by start and kind."""
    def random_only(base: Column) -> Column:
        return F.filter(candidates(text), lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                        & (randomness(s["word"]) > _limit(s["word"], limits)))

    return F.array_sort(F.element_at(F.transform(F.array(known(text)), lambda base: F.concat(base, random_only(base))), 1))


def _limit(word: Column, limits: dict[int, float]) -> Column:
    of = F.lit(0.0)
    for size, p in sorted(limits.items()):
        of = F.when(length_class(F.length(word)) == size, F.lit(p)).otherwise(of)
    return of


def find_secrets(docs: DataFrame, name: str = "secrets", share: float = 0.05) -> DataFrame:
    """``docs`` with column ``name``, an array of ``start, kind, end, word`` ordered by start; ``kind`` is a place in KINDS.

    Positions count characters from 0, ends are exclusive.  Null and empty texts have no secrets.
    """
    return docs.withColumn(name, all_spans(F.coalesce(F.col("text").cast("string"), F.lit("")), refuted(docs, share)))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other text, null texts and other columns stay.

    ``n_chars``, where ``docs`` has it, counts the new text of the rows that changed.
    """
    text, name = F.col("text"), fresh(docs, "secrets")

    def cut(done: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["out"], F.array(piece))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("out"))
    masked = F.aggregate(name, start, cut, lambda d: F.concat(F.concat_ws("", d["out"]), F.substring(text, d["at"] + 1, F.length(text))))
    changed = F.size(name) > 0
    found = find_secrets(docs, name).withColumn("text", F.when(changed, masked).otherwise(text))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def _is(kind: int):
    return lambda k: k == kind


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where secrets stand in each document: counts of the known forms, a digest of their places, and all spans."""
    found = find_secrets(read(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    counts = [F.size(F.filter(F.col("secrets.kind"), _is(k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
