"""Time and distance between consecutive payments of an account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Great-circle distance between two points in degrees; null when one of them is not on the globe."""
    on_globe = F.lit(True)
    for degrees, limit in ((latitude_a, 90), (longitude_a, 180), (latitude_b, 90), (longitude_b, 180)):
        on_globe = on_globe & degrees.between(-limit, limit)
    half_height = F.sin(F.radians(latitude_b - latitude_a) / 2)
    half_width = F.sin(F.radians(longitude_b - longitude_a) / 2)
    chord = half_height * half_height + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * half_width * half_width
    angle = 2 * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))
    return F.when(on_globe, angle * EARTH_RADIUS_KM)


def account_movements(payments: DataFrame) -> DataFrame:
    """Each payment with the one before it on the same account, in order of ts and payment_id.

    Repeated deliveries (equal payment_id) count once. ``seconds`` and ``km`` tell
    how far apart the two are; an account's first payment has neither.

    An account may hold a large share of all payments, so each of its days is
    sorted on its own. Only the first payment of a day looks back further, in a
    table of the last payment of every account and day.
    """
    place = F.struct("ts", "payment_id", "latitude", "longitude")
    rows = payments.dropDuplicates(["payment_id"]).select(
        "account", F.to_date("ts").alias("day"), place.alias("here")
    )
    earlier_days = Window.partitionBy("account").orderBy("day")
    last_before = (
        rows.groupBy("account", "day")
        .agg(F.max_by("here", F.struct("here.ts", "here.payment_id")).alias("last"))
        .select("account", "day", F.lag("last").over(earlier_days).alias("last_before"))
    )
    within_day = Window.partitionBy("account", "day").orderBy("here.ts", "here.payment_id")
    in_order = rows.withColumn("before", F.lag("here").over(within_day))
    paired = in_order.join(last_before, ["account", "day"]).withColumn("before", F.coalesce("before", "last_before"))
    return paired.select(
        "here.payment_id",
        "account",
        "here.ts",
        F.col("before.payment_id").alias("previous_id"),
        F.expr("(here.ts - before.ts) DIV INTERVAL '1' SECOND").alias("seconds"),
        distance_km(
            F.col("before.latitude"), F.col("before.longitude"), F.col("here.latitude"), F.col("here.longitude")
        ).alias("km"),
    )
