"""The way back out of quarantine for export lines whose faults can be mended.

The lines are those that :mod:`paylens.plans.loads` set aside. Three faults are
mended: times in ISO form, amounts with commas between thousands, and missing
coordinates, which become the average of the city's transactions.

A mended line is written once, into a table of returned lines. That table alone
decides where a line counts: among the transactions if it is there, else in the
quarantine. No stop can therefore leave a line in both or in neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schema
from paylens.functions.text import normalize_text
from paylens.operators.lines import is_blank, parse_fields, split_csv_fields, to_typed_record
from paylens.operators.totals import sum_exactly
from paylens.plans.lines import TYPED_LINES_SQL, typed_fields_sql
from paylens.plans.loads import TRANSACTION, load_exports, loaded_quarantine, loaded_transactions
from paylens.session import scratch_folder
from paylens.sources.ledger import Ledger, missing_from
from paylens.sources.tables import read_lines

LINE = ("line_id", "file_name", "line_no")
RETURNED = f"line_id long, {TRANSACTION}"
_ISO_TIME = r"^\s*(\d{4})-(\d{2})-(\d{2})T(\d{2}:\d{2})\s*$"
_THOUSANDS = r"^ *[+-]?\d{1,3}(,\d{3})+([.eE][^,]*)? *$"


def city_centres(tx: DataFrame) -> DataFrame:
    """Average latitude and longitude of the transactions of each named city."""
    axes = F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(f"location.{axis}").alias("degrees")) for axis in ("latitude", "longitude")])
    degrees = tx.where("location.city IS NOT NULL").select(F.col("location.city").alias("city"), F.inline(axes))
    sums = sum_exactly(degrees, ["city", "axis"], "degrees", "total", {"rows": (F.count(F.lit(1)), F.sum)})
    mean = F.col("total") / F.col("rows")
    return sums.groupBy("city").agg(
        F.max(F.when(F.col("axis") == "latitude", mean)).alias("centre_latitude"),
        F.max(F.when(F.col("axis") == "longitude", mean)).alias("centre_longitude"),
    )


def mend_lines(lines: DataFrame, centres: DataFrame) -> DataFrame:
    """Quarantined lines parsed again after mending; ``valid`` tells which are transactions now."""
    fields = split_csv_fields(lines, keep=LINE).withColumn("city", normalize_text(schema.CITY_FIELD))
    latitude, longitude, amount = (F.col(c) for c in (schema.LATITUDE_FIELD, schema.LONGITUDE_FIELD, schema.AMOUNT_FIELD))
    absent = latitude.isNull() | is_blank(latitude) | longitude.isNull() | is_blank(longitude)
    placed = absent & F.col("centre_latitude").isNotNull()
    mended = fields.join(centres, "city", "left").withColumns(
        {
            schema.TIME_FIELD: F.regexp_replace(schema.TIME_FIELD, _ISO_TIME, "$2/$3/$1 $4"),
            schema.AMOUNT_FIELD: F.when(amount.rlike(_THOUSANDS), F.replace(amount, F.lit(","), F.lit(""))).otherwise(amount),
            schema.LATITUDE_FIELD: F.when(placed, F.col("centre_latitude").cast("string")).otherwise(latitude),
            schema.LONGITUDE_FIELD: F.when(placed, F.col("centre_longitude").cast("string")).otherwise(longitude),
        }
    )
    return parse_fields(mended.select(*LINE, *schema.RAW_FIELDS), keep=LINE)


def _returns(spark: SparkSession, store: str) -> Ledger:
    return Ledger(spark, f"{store.rstrip('/')}/returns", "returned long")


def returned_lines(spark: SparkSession, store: str) -> DataFrame:
    """The transactions of mended lines, with the place of each line."""
    return _returns(spark, store).table("lines", RETURNED)


def remaining_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The invalid lines of all loaded files that were not mended."""
    return missing_from(loaded_quarantine(spark, store), returned_lines(spark, store), LINE)


def all_transactions(spark: SparkSession, store: str) -> DataFrame:
    """The transactions of all loaded files, mended lines included."""
    return loaded_transactions(spark, store).unionByName(returned_lines(spark, store).drop("line_id"))


def repair_quarantine(spark: SparkSession, store: str) -> None:
    """Return every line of the quarantine that can be mended to the transactions of ``store``."""
    centres = city_centres(loaded_transactions(spark, store))
    mended = mend_lines(remaining_quarantine(spark, store), centres).where("valid")
    ledger = _returns(spark, store)
    step = ledger.new_step()
    stored = ledger.write(step, "lines", to_typed_record(mended, keep=LINE))
    if not stored.isEmpty():
        ledger.finish(step, stored.agg(F.count("*").alias("returned")))


def repair_report(spark: SparkSession, store: str) -> DataFrame:
    """Every line that was ever set aside, whether it was returned, and the transaction that it became."""
    returned = returned_lines(spark, store).withColumn("returned", F.lit(True))
    return loaded_quarantine(spark, store).select(*LINE).join(returned, list(LINE), "left").select(
        "line_id",
        F.coalesce("returned", F.lit(False)).alias("returned"),
        *("ts", "customer", "amount", "description", "category", "card_type", "account"),
        *("location.latitude", "location.longitude", "location.city"),
    )


def repair_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exported files, mend what can be mended, and report on every line that was set aside."""
    store = scratch_folder(spark, "repair")
    load_exports(read_lines(spark, tables_dir), store)
    repair_quarantine(spark, store)
    return repair_report(spark, store)


# --- The report stated in SQL over a ``txn_lines`` view, to check the job. ---
_ABSENT = " OR ".join(f"coalesce(regexp_replace({f}, '[\\x00-\\x20]', '', 'g'), '') = ''" for f in ("f8", "f9"))
_TRANSACTION = "ts, customer, amount, description, category, card_type, account, latitude, longitude, city"
REPAIR_REPORT_SQL = (
    TYPED_LINES_SQL
    + ", centres AS (SELECT city, avg(latitude) AS lat, avg(longitude) AS lon FROM va "
    "WHERE valid AND city IS NOT NULL GROUP BY city), "
    f"faulty AS (SELECT dl.*, lat IS NOT NULL AND ({_ABSENT}) AS placed, lat, lon "
    "FROM dl JOIN va USING (line_id) LEFT JOIN centres USING (city) WHERE NOT valid), "
    "mended AS (SELECT * REPLACE ("
    "regexp_replace(f0, '^\\s*(\\d{4})-(\\d\\d)-(\\d\\d)T(\\d\\d:\\d\\d)\\s*$', '\\2/\\3/\\1 \\4') AS f0, "
    "CASE WHEN regexp_full_match(trim(f2), '[+-]?\\d{1,3}(,\\d{3})+(\\.\\d+)?') THEN replace(f2, ',', '') ELSE f2 END AS f2, "
    "CASE WHEN placed THEN CAST(lat AS VARCHAR) ELSE f8 END AS f8, "
    "CASE WHEN placed THEN CAST(lon AS VARCHAR) ELSE f9 END AS f9) FROM faulty), "
    f"again AS (WITH {typed_fields_sql('mended', 'line_id')} SELECT * FROM va) "
    f"SELECT again.line_id, valid AS returned, COLUMNS(t.* EXCLUDE (line_id)) FROM again "
    f"LEFT JOIN (SELECT line_id, {_TRANSACTION} FROM again WHERE valid) t ON t.line_id = again.line_id"
)
