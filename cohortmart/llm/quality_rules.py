"""Quality rules as a ledger: measure each text once, keep one failure bit per rule, judge by policies later."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmart.llm.text import BLANKS, let, strip_blanks, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A text fails when `fails`, an SQL condition on the measurements, is true."""

    name: str
    fails: str


#: Bit i of a ledger belongs to rule i. Append new rules; never reorder, or stored ledgers change their meaning.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_text_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("shouting", "2 * n_capitals > word_chars"),
)

#: Versioned policies: the rules in force, by name.
POLICIES = {
    "length_and_repetition": ("too_few_words", "repeated_passages"),
    "prose": tuple(r.name for r in RULES),
}


def measure(text: Column) -> dict[str, Column]:
    """The measurements of a text; all are 0 for NULL, empty or blank texts."""
    text = F.coalesce(text, F.lit(""))
    solid = F.translate(text, BLANKS, "")
    filled = F.filter(F.split(text, "\n", -1), lambda x: strip_blanks(x) != "")
    return {
        "n_words": F.size(words_of(text)).cast("long"),
        "word_chars": F.length(solid).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_capitals": let(solid, lambda x: F.length(x) - F.length(F.regexp_replace(x, r"\p{Lu}+", ""))).cast("long"),
        "n_text_lines": F.size(filled).cast("long"),
        "n_dup_lines": let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words_of(text), _repeated_words).cast("long"),
    }


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """`docs` with all measurements and `failed_rules`, a bitmask of the rules that the text fails.

    Every row is judged alone, so NULL ids and repeated rows are fine. Columns named like a measurement are replaced.
    """
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(rules)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return docs.withColumns(measure(F.col(text_col))).withColumn("failed_rules", mask)


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    names = [r.name for r in rules]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of a ledger fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that would pass if this rule alone were left out."""
    mask = policy_mask(policy, rules)
    own = F.col("failed_rules").bitwiseAND(F.lit(mask))
    per_mask = ledger.groupBy(own.alias("mask")).count()
    in_force = [(r.name, 1 << i) for i, r in enumerate(rules) if mask >> i & 1]
    names = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(bit).cast("long").alias("bit")) for n, bit in in_force])
    return (
        per_mask.select("mask", "count", F.inline(names))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text.

    Hashes of 1, 2 and 4 words are paired up, so each window costs three hashes and no slice of words.
    """
    windows = F.transform(words, lambda w: F.xxhash64(w))
    for reach in (1, 2, 4):
        windows = let(windows, lambda w: F.zip_with(w, F.slice(w, reach + 1, F.size(w)), lambda a, b: F.xxhash64(a, b)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(
        F.slice(windows, 1, F.size(words) - WINDOW + 1),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_covered(w)),
    ))


def _covered(windows: Column) -> Column:
    """Sorts the windows by hash, keeps those with an equal neighbour and adds up the words they cover."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = let(ordered, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: (F.when(i > 0, F.get(s, i - 1)["h"]) == x["h"]).eqNullSafe(True)
                 | (F.get(s, i + 1)["h"] == x["h"]).eqNullSafe(True)),
        lambda x: x["i"],
    )))
    return let(starts, lambda s: F.aggregate(
        F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n,
    ))
