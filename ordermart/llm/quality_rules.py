"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit per failed
rule, so that a policy, which is a named set of rules, is applied later by one bitwise AND, and the
effect of leaving a rule out is counted from the bits without reading any text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import WORD, let, words

# Rule name and the condition under which a document fails it. The place in this list is the
# rule's bit: add rules at the end and never reuse a place.
RULES: tuple[tuple[str, str], ...] = (
    ("too_short", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbol_noise", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 4 AND 100 * n_dup_lines > 40 * n_lines"),
    ("shouting", "100 * n_upper_words > 40 * n_words"),
    ("odd_word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)"),
)

# Policies by version; a stored ledger can be judged by any of them.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_phrases"),
    "v1": ("too_short", "repeated_phrases", "symbol_noise", "repeated_lines", "shouting", "odd_word_length"),
}


def repeated_window_words(tokens: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in ``tokens``.

    Windows are compared by 64-bit hash. Only texts with a repeated window sort their windows.
    """

    def covered(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            placed,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda a, s: F.struct((a["n"] + F.least(F.lit(3), s - a["last"])).alias("n"), s.alias("last")),
            lambda a: a["n"],
        )

    def count(w: Column) -> Column:
        grams = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )
        return F.when(F.size(w) < 4, 0).otherwise(
            let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))
        )

    return let(tokens, count).cast("long")


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ID, measurements and ``failed_rules``, a bit for each entry of RULES.

    Null and empty texts measure 0 everywhere (and so fail ``too_short``). Repeated rows give
    repeated results; columns beyond the two named are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("doc_id"),
        text.alias("_text"),
        words(text).alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
    )
    measured = split.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words")).alias("n_repeat_words"),
        F.regexp_count("_text", F.lit(r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D]*\p{Lu}{2})[^\x20\x09-\x0D\p{Ll}]+(?![^\x20\x09-\x0D])"))
        .cast("long")
        .alias("n_upper_words"),
    )
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(F.lit(0)) for k, (_, fails) in enumerate(RULES)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed_rules", total.cast("long"))


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    places = {name: k for k, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in names)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether a document passes every rule of the policy."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0)


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that would be kept without it.

    The ledger is first counted per combination of bits, so only a few rows are shuffled.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy])))
    combos = ledger.groupBy(failed.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    per_rule = [
        F.struct(
            F.lit(name).alias("rule"),
            F.sum(F.when(F.col("bits").bitwiseAND(F.lit(rule_mask((name,)))) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == rule_mask((name,)), F.col("n")).otherwise(0)).alias("n_regained"),
        )
        for name in POLICIES[policy]
    ]
    return combos.agg(F.array(*per_rule).alias("rules")).select(F.inline("rules")).select(
        "rule", F.coalesce("n_failed", F.lit(0)).alias("n_failed"), F.coalesce("n_regained", F.lit(0)).alias("n_regained")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality ledger of all documents with the verdicts of the base rules and of the latest policy."""
    ledger = apply_policy(quality_ledger(read_table(spark, tables, "documents")), "v1")
    base_failed = F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES["base"]))) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "kept", "failed_rules", "n_lines", "n_upper_words",
    )
