"""Descriptions that miss their spending category through a typo or an added note.

Categories go by whole descriptions, so ``CAR INSURANCE`` and ``RESTAURANT, ORDER``
fall to the default category. This report names the rule that each of them
nearly meets, with the transactions and the money that the category lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.categories import CATEGORY_RULES, DEFAULT_CATEGORY
from paylens.operators.lines import evaluate_once, parse_lines
from paylens.operators.totals import sum_exactly
from paylens.plans.batch import batch_transactions
from paylens.plans.lines import BATCH_TRANSACTIONS_SQL
from paylens.sources.tables import read_lines

MOST_EDITS = 1
_RULES = [(text, category) for category, texts in CATEGORY_RULES for text in texts]
_LONGEST = max(len(text) for text, _ in _RULES) + MOST_EDITS


def heads(text: Column) -> Column:
    """The text and its beginnings that end before a character that is neither letter nor digit.

    Those too long to be within ``MOST_EDITS`` of any rule are left out, so the
    work per text is bounded however long it is.
    """

    def head(size: Column) -> Column:
        after = F.substring(text, size + 1, F.lit(1))
        return F.when((after == "") | after.rlike(r"[^\p{L}\p{Nd}]"), F.substring(text, F.lit(1), size))

    sizes = F.sequence(F.lit(1), F.least(F.length(text), F.lit(_LONGEST)))
    return F.array_compact(F.transform(sizes, head))


def nearest_rule(beginnings: Column) -> Column:
    """(edits, rule, suggested) of the rule nearest to any of the texts; null if none is near."""

    def edits(rule: str) -> Column:
        distances = F.transform(beginnings, lambda head: F.levenshtein(head, F.lit(rule), MOST_EDITS))
        return F.array_min(F.filter(distances, lambda distance: distance >= 0))

    near = F.array(*[F.struct(edits(rule).alias("edits"), F.lit(rule).alias("rule"), F.lit(category).alias("suggested")) for rule, category in _RULES])
    return F.array_min(F.filter(near, lambda found: found["edits"].isNotNull()))


def find_gaps(tx: DataFrame) -> DataFrame:
    """One row per uncategorised description that is nearly one of the rules.

    Transactions are added up first, so each description is compared once.
    """
    missed = tx.where((F.col("category") == DEFAULT_CATEGORY) & (F.col("description") != ""))
    totals = sum_exactly(missed, ["description"], also={"transactions": (F.count(F.lit(1)), F.sum)})
    keep = ("description", "transactions", "total_spent")
    compared = evaluate_once(totals, keep, {"heads": heads(F.col("description"))})
    found = evaluate_once(compared, keep, {"near": nearest_rule(F.col("heads"))}).where("near IS NOT NULL")
    return found.select("description", "near.rule", "near.suggested", "near.edits", "transactions", "total_spent")


def category_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near misses among the descriptions of all exported lines."""
    return find_gaps(batch_transactions(parse_lines(read_lines(spark, tables_dir)), with_ids=False))


# --- The report stated in SQL over a ``txn_lines`` view, to check the query. ---
_RULE_VALUES = ", ".join(f"('{rule}', '{category}')" for rule, category in _RULES)
CATEGORY_GAPS_SQL = (
    BATCH_TRANSACTIONS_SQL
    + ", missed AS (SELECT description, count(*) AS transactions, "
    "CAST(sum(CAST(amount AS DECIMAL(28, 6))) AS DOUBLE) AS total_spent FROM tx "
    f"WHERE category = '{DEFAULT_CATEGORY}' AND description IS NOT NULL GROUP BY description), "
    "sizes AS (SELECT *, unnest(range(1, length(description) + 1)) AS size FROM missed), "
    "heads AS (SELECT *, description[:size] AS head FROM sizes "
    "WHERE size = length(description) OR regexp_matches(description[size + 1], '[^\\p{L}\\p{Nd}]')), "
    f"rules(rule, suggested) AS (VALUES {_RULE_VALUES}) "
    "SELECT description, rule, suggested, CAST(levenshtein(head, rule) AS INTEGER) AS edits, transactions, total_spent "
    f"FROM heads, rules WHERE levenshtein(head, rule) <= {MOST_EDITS} "
    "QUALIFY row_number() OVER (PARTITION BY description ORDER BY levenshtein(head, rule), rule) = 1"
)
