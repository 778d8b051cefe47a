"""Quality rules as a ledger of failure bits, so that policies can change without reading text again.

Every rule is evaluated once per document. The ledger keeps the measurements
and one 64-bit number whose bit *i* says that rule *i* failed. A policy is a
named, versioned set of rules; whether a document passes it, and what a policy
would keep without one of its rules, are then questions about single integers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.lines import evaluate_once

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals",
)


@dataclass(frozen=True)
class Rule:
    """A named condition, in SQL over the measurements, that a bad document meets."""

    name: str
    fails: str


# The place of a rule in this list is its bit; new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "100 * n_symbols > 4 * word_chars"),
    Rule("marks", "100 * n_marks > 8 * word_chars"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
)
BASE = ("few_words", "repeated_words")
POLICIES: Mapping[str, Sequence[str]] = {
    "base-1": BASE,
    "prose-1": tuple(rule.name for rule in RULES),
}


def measure(docs: DataFrame) -> DataFrame:
    """One row (doc_id and the measurements) per row of ``docs`` (doc_id, text).

    A null text has no words and measures 0 throughout. Repeated rows are
    measured each on their own. ``n_repeat_words`` counts the words that lie in
    a window of five words whose text occurs in two or more places.
    """
    text = F.coalesce("text", F.lit(""))
    counted = evaluate_once(
        docs,
        ("doc_id",),
        {
            "hashes": F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
            "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_marks": F.regexp_count(text, F.lit(r"[!?]")).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        },
    )
    plain = ("doc_id", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_words", "n_lines", "n_dup_lines")
    windows = evaluate_once(
        counted,
        ("doc_id", "word_chars", "n_symbols", "n_marks", "n_capitals"),
        {
            "n_words": F.size("hashes").cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "windows": F.when(
                F.size("hashes") > WINDOW,
                F.transform(
                    F.sequence(F.lit(0), F.size("hashes") - WINDOW),
                    lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
                ),
            ),
        },
    )
    # Most documents repeat no window; only the others pay for sorting.
    ranked = evaluate_once(
        windows,
        plain,
        {
            "ranked": F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))),
            )
        },
    )
    repeats = evaluate_once(
        ranked,
        plain,
        {
            "places": F.sort_array(
                F.transform(
                    F.filter(
                        "ranked",
                        lambda x, i: (x.window == F.get("ranked", i - 1).window).eqNullSafe(True)
                        | (x.window == F.get("ranked", i + 1).window).eqNullSafe(True),
                    ),
                    lambda x: x["at"],
                )
            )
        },
    )
    covered = F.aggregate(
        F.transform("places", lambda at, i: F.least(F.lit(WINDOW), at - F.coalesce(F.get("places", i - 1), at - WINDOW))),
        F.lit(0),
        lambda total, words: total + words,
    )
    counts = evaluate_once(repeats, plain, {"n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")})
    return counts.select("doc_id", *MEASURES)


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The measurements of each document and ``failed``, whose bit i is set when rule i fails."""
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return evaluate_once(measure(docs), ("doc_id", *MEASURES), {"failed": failed})


def mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    places = {rule.name: i for i, rule in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def passes(names: Sequence[str], rules: Sequence[Rule] = RULES) -> Column:
    """Whether a row of the ledger breaks none of the named rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(names, rules)).cast("long")) == 0


def ablations(
    entries: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Per policy and rule: documents that break it, and those that only this rule rejects.

    Documents are first counted per pattern of failures; there are at most
    2 ** len(rules) patterns, so the comparison of policies costs nothing.
    """
    patterns = entries.groupBy("failed").agg(F.count("*").alias("documents"))
    cases = F.array(
        *[
            F.struct(
                F.lit(policy).alias("policy"),
                F.lit(name).alias("rule"),
                F.lit(mask([name], rules)).cast("long").alias("bit"),
                F.lit(mask(names, rules)).cast("long").alias("mask"),
            )
            for policy, names in policies.items()
            for name in names
        ]
    )
    broken = F.col("failed").bitwiseAND(F.col("mask"))
    return (
        patterns.select("failed", "documents", F.inline(cases))
        .groupBy("policy", "rule")
        .agg(
            F.sum(F.when(broken.bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0)).alias("broken_by"),
            F.sum(F.when(broken == F.col("bit"), F.col("documents")).otherwise(0)).alias("rejected_by_it_alone"),
        )
    )
