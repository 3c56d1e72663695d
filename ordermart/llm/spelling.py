"""Spelling variants: words that differ by one character, each with the form it is most likely meant to be.

Two words within one edit have nearly the same letters: as multisets they differ by two letters at most
(one replaced) or by one (inserted or deleted). The multiset is read as a binary vector with a place for
each letter's first, second, ... occurrence, so that near words are at a Hamming distance of two
at most. PartEnum finds these pairs exactly: the places are dealt into PARTS parts, and each word has a
signature for each choice of parts to leave out. Words of one length differ in two parts at most, so their
signatures leave out two and take the length in; words of different lengths differ in one part only.
Equal signatures are joined, and the edit distance decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import work_root
from .columns import ascii_lower

LEAST_CHARS = 6
LEAST_COUNT = 5
# A form is so many times as frequent as its variants.
TIMES = 5
PARTS = 7


def word_counts(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word``, ``n``: how often each word occurs in all texts.

    Words are unbroken runs of the letters A-Z, a-z and those from U+00C0 to U+00FF, with A-Z in lower
    case. Shorter and rarer ones are left out. A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(rf"[a-zA-ZÀ-ÿ]{{{least_chars},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(ascii_lower(F.col("run")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def signatures(words: DataFrame) -> DataFrame:
    """``key``, ``word``, ``n``: the signatures of each word."""
    letters = words.select("word", "n", F.array_sort(F.split("word", "")).alias("letters"))
    places = F.transform("letters", lambda c, i: F.xxhash64(c, i - F.array_position("letters", c)))

    def part(k: int) -> Column:
        own = F.filter("places", lambda x: F.pmod(x, F.lit(PARTS)) == k)
        return F.aggregate(own, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)).alias(f"part_{k}")

    def key(out: tuple[int, ...], *more: Column) -> Column:
        return F.xxhash64(F.lit(sum(1 << k for k in out)), *[f"part_{k}" for k in range(PARTS) if k not in out], *more)

    keys = [key(out) for out in combinations(range(PARTS), 1)] + [key(out, F.length("word")) for out in combinations(range(PARTS), 2)]
    return letters.select("word", "n", places.alias("places")).select("word", "n", *map(part, range(PARTS))).select(F.explode(F.array(*keys)).alias("key"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n``: all pairs of words one inserted, deleted or replaced character apart, both ways."""
    keys = signatures(words)
    x, y = keys.alias("x"), keys.alias("y")
    alike = (F.col("x.word") < F.col("y.word")) & (F.abs(F.length("x.word") - F.length("y.word")) <= 1)
    pairs = (
        x.join(y, (F.col("x.key") == F.col("y.key")) & alike & (F.levenshtein("x.word", "y.word", 1) == 1))
        .select(F.struct("x.word", "x.n").alias("a"), F.struct("y.word", "y.n").alias("b")).distinct()
    )
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("a.*", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """One row per word of ``words`` (``word``, ``n``; each word once) with its most likely spelling.

    ``form`` is the most frequent near word, of equally frequent ones the first in code-point order, if it
    is at least ``times`` as frequent as the word; else null. ``root`` is where following the forms
    from word to word ends, the word itself if it has no form. ``n_near`` counts the near words and
    ``form_n`` is the frequency of the form.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    work_root(words.sparkSession)  # checkpoints need the session's shared folder
    words = words.checkpoint()
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, -F.col("best.less")).alias("form_n")
    ).checkpoint()

    # Every step doubles how far a root looks ahead. Forms gain in frequency at each link, so chains are short.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
