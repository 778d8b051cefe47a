"""Batch metrics that are kept up to date file by file, without reading earlier files again.

Each metric is stored as sums that can be added up: one row per file and group,
with the whole numbers of :mod:`paylens.operators.totals`. A count is a total of
ones. New files only add their own sums, and a group's value is the total of
all its sums. What changed is reported per file, as if the files had arrived
one after the other in the order of their names.

A ledger remembers the loaded files. It settles the sums, the report and the
records of a step together, so a run that stops halfway leaves nothing behind.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.operators import metrics
from paylens.operators.lines import parse_lines, to_typed_record
from paylens.operators.totals import PART, amount_tier_and_part, total_of_parts
from paylens.plans.lines import BATCH_TRANSACTIONS_SQL
from paylens.session import scratch_folder
from paylens.sources.ledger import Ledger, missing_from
from paylens.sources.tables import read_lines

# The columns that each metric groups by; ``amount`` only where it is part of the group.
GROUPS = {
    "transactions_by_city": ("city",),
    "large_payments_by_amount": ("customer", "amount"),
    "customer_activity_by_city": ("city", "customer"),
    "top_customers": ("customer",),
    "card_spend_by_city": ("city", "card_type"),
}
MONEY = ("top_customers", "card_spend_by_city")
GROUP = "struct<city:string,customer:string,card_type:string,amount:double>"
FILES = "file_name string, transactions long"
SUMS = f"file_name string, metric string, grp {GROUP}, tier int, part {PART}"
CHANGES = (
    "file_name string, metric string, city string, customer string, card_type string, amount double, "
    "value double, previous double"
)
RECORD = (
    "file_name string, ts timestamp_ntz, customer string, amount double, description string, category string, "
    "card_type string, account long, location struct<latitude:double,longitude:double,city:string,country:string>"
)
PERIOD = "customer string, ts timestamp_ntz, amount double"


def metrics_ledger(spark: SparkSession, store: str) -> Ledger:
    """The ledger of the files whose transactions the metrics in ``store`` include."""
    return Ledger(spark, store.rstrip("/"), FILES)


def metric_sums(tx: DataFrame) -> DataFrame:
    """Sums of the five grouped metrics per file, from typed transactions with their ``file_name``.

    All metrics share one pass and one shuffle, after sums within each task.
    """
    values = {"city": F.col("location.city"), "customer": F.col("customer"), "card_type": F.col("card_type"), "amount": F.col("amount")}

    def entry(metric: str) -> Column:
        kinds = {"city": "string", "customer": "string", "card_type": "string", "amount": "double"}
        group = [
            (values[name] if name in GROUPS[metric] else F.lit(None).cast(kind)).alias(name)
            for name, kind in kinds.items()
        ]
        worth = F.col("amount") if metric in MONEY else F.lit(1.0)
        return F.struct(F.lit(metric).alias("metric"), F.struct(*group).alias("grp"), worth.alias("worth"))

    entries = tx.select("file_name", F.explode(F.array(*[entry(metric) for metric in GROUPS])).alias("e")).select("file_name", "e.*")
    counted = (F.col("metric") != "large_payments_by_amount") | (F.col("grp.amount") > metrics.LARGE_PAYMENT_THRESHOLD)
    tier, part = amount_tier_and_part("worth")
    return entries.where(counted).groupBy("file_name", "metric", "grp", tier.alias("tier")).agg(F.sum(part).alias("part"))


def metric_changes(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Value of each group after and before each file of ``new`` that has it, given the sums of earlier files.

    Every window covers one group, with a row per file and tier at most.
    """
    before = earlier.groupBy("metric", "grp", "tier").agg(F.sum("part").cast(PART).alias("part"))
    sums = before.select(F.lit(None).cast("string").alias("file_name"), "metric", "grp", "tier", "part").unionByName(new)
    group = Window.partitionBy("metric", "grp")
    by_file = sums.withColumn("tiers", F.collect_set("tier").over(group)).groupBy("metric", "grp", "file_name").agg(
        F.first("tiers").alias("tiers"),
        F.map_from_entries(F.collect_list(F.struct("tier", "part"))).alias("parts"),
    )
    # A tier that a file lacks still counts with what earlier files put there.
    filled = by_file.select("metric", "grp", "file_name", "parts", F.explode("tiers").alias("tier")).withColumn(
        "part", F.coalesce(F.try_element_at("parts", F.col("tier")), F.lit(0).cast(PART))
    )
    so_far = Window.partitionBy("metric", "grp", "tier").orderBy(F.col("file_name").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = filled.withColumn("part", F.sum("part").over(so_far).cast(PART))
    # A tier is part of a total from its first amount on; before that it adds nothing.
    totals = running.groupBy("metric", "grp", "file_name").agg(
        total_of_parts(F.collect_list(F.struct("tier", "part"))).alias("value")
    )
    in_order = group.orderBy(F.col("file_name").asc_nulls_first())
    return (
        totals.withColumn("previous", F.lag("value").over(in_order))
        .where(F.col("file_name").isNotNull())
        .select("file_name", "metric", "grp.*", "value", "previous")
    )


def refresh_metrics(lines: DataFrame, store: str) -> None:
    """Bring the metrics in ``store`` up to date with the files of ``lines`` that it does not include yet.

    ``lines`` has (line_id, file_name, line_no, line) and holds whole files.
    Files are told apart by their exact names. They count in the order of their
    names, after all files of earlier runs.
    """
    spark = lines.sparkSession
    ledger = metrics_ledger(spark, store)
    new = missing_from(lines, ledger.entries(), ["file_name"])
    if new.isEmpty():
        return
    earlier = ledger.table("sums", SUMS)
    seen = ledger.table("period", PERIOD)
    tx = to_typed_record(parse_lines(new).where("valid"), keep=("file_name",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        step = ledger.new_step()
        sums = ledger.write(step, "sums", metric_sums(tx))
        ledger.write(step, "changes", metric_changes(sums, earlier))
        ledger.write(step, "leisure", metrics.transactions_in_category(tx))
        ledger.write(step, "period", _unseen(metrics.transactions_in_period(tx), seen))
        counts = tx.groupBy("file_name").agg(F.count("*").alias("transactions"))
        report = new.select("file_name").distinct().join(counts, "file_name", "left")
        ledger.finish(step, report.select("file_name", F.coalesce("transactions", F.lit(0).cast("long")).alias("transactions")))
    finally:
        tx.unpersist()


def _unseen(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows that are not in ``seen``, null matching null."""
    known = seen.select(F.struct(*rows.columns).alias("known"))
    return rows.join(known, F.struct(*[rows[c] for c in rows.columns]) == F.col("known"), "left_anti")


def changed_metrics(spark: SparkSession, store: str) -> DataFrame:
    """What each file changed: a row per file, metric and group, with the value after and before it."""
    return metrics_ledger(spark, store).table("changes", CHANGES)


def stored_metric(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A metric over all files so far, with the columns that the batch job gives it.

    Leisure transactions carry their file instead of a number, as numbers would change with every file.
    """
    ledger = metrics_ledger(spark, store)
    if name == "leisure_transactions":
        return ledger.table("leisure", RECORD)
    if name == "transactions_in_period":
        return ledger.table("period", PERIOD)
    parts = ledger.table("sums", SUMS).where(F.col("metric") == name).groupBy("grp", "tier").agg(F.sum("part").cast(PART).alias("part"))
    totals = parts.groupBy("grp").agg(total_of_parts(F.collect_list(F.struct("tier", "part"))).alias("value"))
    if name == "large_payments_by_amount":
        return totals.select(F.col("value").cast("long").alias("large_payments"), "grp.customer")
    value = F.col("value").alias("total_spent") if name in MONEY else F.col("value").cast("long").alias("transactions")
    return totals.select(*[f"grp.{column}" for column in GROUPS[name]], value)


def refresh_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in every exported file by the order of names, and report how each changed the metrics."""
    store = scratch_folder(spark, "metrics")
    refresh_metrics(read_lines(spark, tables_dir), store)
    return changed_metrics(spark, store)


# --- The changes stated in SQL over a ``txn_lines`` view, to check the job. ---
def _changes_sql(metric: str) -> str:
    columns = {"city": "VARCHAR", "customer": "VARCHAR", "card_type": "VARCHAR", "amount": "DOUBLE"}
    group = ", ".join(c if c in GROUPS[metric] else f"CAST(NULL AS {kind}) AS {c}" for c, kind in columns.items())
    value = "sum(CAST(amount AS DECIMAL(28, 6)))" if metric in MONEY else "count(*)"
    large = f" AND amount > {metrics.LARGE_PAYMENT_THRESHOLD}" if metric == "large_payments_by_amount" else ""
    keys = ", ".join(("file_name", *GROUPS[metric]))
    return f"SELECT file_name, '{metric}' AS metric, {group}, {value} AS added FROM va WHERE valid{large} GROUP BY {keys}"


METRIC_CHANGES_SQL = (
    BATCH_TRANSACTIONS_SQL
    + ", added AS ("
    + " UNION ALL ".join(_changes_sql(metric) for metric in GROUPS)
    + "), summed AS (SELECT *, CAST(sum(added) OVER w AS DOUBLE) AS value FROM added "
    "WINDOW w AS (PARTITION BY metric, city, customer, card_type, amount ORDER BY file_name)) "
    "SELECT file_name, metric, city, customer, card_type, amount, value, lag(value) OVER "
    "(PARTITION BY metric, city, customer, card_type, amount ORDER BY file_name) AS previous FROM summed"
)
