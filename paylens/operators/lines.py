"""Ingestion of exported CSV lines: header removal, field splitting, parsing, validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import schema
from paylens.functions.categories import categorize
from paylens.functions.location import nest_location
from paylens.functions.numbers import parse_account, parse_decimal
from paylens.functions.text import EDGE_CHARS, normalize_text
from paylens.functions.times import parse_time

# CSV dialect of the exports: comma separated, double quotes, "" for a quote inside quotes.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only spaces, tabs and other controls."""
    return F.btrim(line, F.lit(EDGE_CHARS)) == ""


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Remove blank lines and every line equal to its own file's first line.

    The header of a file is its line 1; copies of it anywhere in the same file
    go too. The anti-join is keyed on (file, text), so even a file holding a
    large share of all lines spreads over many tasks; with few files the
    header table is tiny and adaptive execution broadcasts it.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", "line").distinct()
    kept = lines.where(F.col("line").isNotNull() & ~is_blank(F.col("line")))
    return kept.join(headers, on=["file_name", "line"], how="left_anti")


def evaluate_once(df: DataFrame, keep: tuple[str, ...], values: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``values``, computing each value exactly once per row.

    A later filter on a projected column is pushed below the projection by the
    optimizer, which copies the column's whole expression into the filter; for
    CSV splitting and pattern parsing that would repeat the work for every
    reference. The values are therefore produced by a one-row generator, whose
    output no filter can be pushed through.
    """
    packed = F.array(F.struct(*[col.alias(name) for name, col in values.items()]))
    return df.select(*keep, F.inline(packed))


def csv_fields(line: Column | str) -> Column:
    """Struct of the first eleven CSV fields of a line as text (missing ones null)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_csv(c, schema.RAW_DDL, CSV_OPTIONS)


def split_csv_fields(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name", "line_no")) -> DataFrame:
    """Add the eleven positional fields f0..f10; an empty field, quoted or not, is null."""
    fields = csv_fields("line")
    values = {name: F.nullif(fields.getField(name), F.lit("")) for name in schema.RAW_FIELDS}
    return evaluate_once(lines, keep, values)


def parse_fields(fields: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, normalised and categorised columns from f0..f10, with validity.

    ``valid`` is true when time, amount, account and both coordinates parse;
    ``reason`` names the fields that failed (null for valid rows).
    """
    typed = evaluate_once(
        fields,
        keep,
        {
            "ts": parse_time(F.col(schema.TIME_FIELD)),
            "customer": normalize_text(schema.CUSTOMER_FIELD),
            "amount": parse_decimal(F.col(schema.AMOUNT_FIELD)),
            "description": normalize_text(schema.DESCRIPTION_FIELD),
            "card_type": normalize_text(schema.CARD_FIELD),
            "account": parse_account(F.col(schema.ACCOUNT_FIELD)),
            "latitude": parse_decimal(F.col(schema.LATITUDE_FIELD)),
            "longitude": parse_decimal(F.col(schema.LONGITUDE_FIELD)),
            "city": normalize_text(schema.CITY_FIELD),
        },
    )
    checks = [
        ("time", "ts"),
        ("amount", "amount"),
        ("account", "account"),
        ("latitude", "latitude"),
        ("longitude", "longitude"),
    ]
    reason = F.concat_ws(
        ",", *[F.when(F.col(column).isNull(), F.lit(f"bad {label}")) for label, column in checks]
    )
    return typed.select(
        "*",
        categorize("description").alias("category"),
        F.nullif(reason, F.lit("")).alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def to_typed_record(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed transaction record (without id) from parsed, normalised columns."""
    return parsed.select(
        *keep,
        "ts",
        "customer",
        "amount",
        "description",
        "category",
        "card_type",
        "account",
        nest_location(F.col("latitude"), F.col("longitude"), F.col("city"), normalize=False).alias(
            "location"
        ),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines (headers and blanks removed) split, parsed and flagged valid or not.

    Keeps line_id, file_name, line_no and line so invalid lines can be set aside
    with their origin.
    """
    data = drop_header_lines(lines)
    keep = ("line_id", "file_name", "line_no", "line")
    fields = split_csv_fields(data, keep=keep)
    return parse_fields(fields, keep=keep)


def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed parsing or validation, with their origin and the reason."""
    return parsed.where(~F.col("valid")).select("line_id", "file_name", "line_no", "line", "reason")
