"""Cards used at two places too far apart for the time between the payments.

Each payment is compared with the card's previous one.  A window over one
card-day finds it within a day.  Across days, only the first and last payment
of each card-day are needed, so a card with very many payments is spread over
its days instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytables.sources import read_tables

EARTH_RADIUS_KM = 6371.0
MAX_SPEED = 900.0  # km/h, about that of an airliner
NEAR_KM = 1.0  # closer places count as one


def great_circle_km(lat: Column, longitude: Column, other_lat: Column, other_longitude: Column) -> Column:
    """Distance between two places on a sphere, by the haversine formula."""
    north, east = F.radians(other_lat - lat) / 2, F.radians(other_longitude - longitude) / 2
    half_chord = (
        F.pow(F.sin(north), 2)
        + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(east), 2)
    )
    return F.asin(F.sqrt(F.least(half_chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def hours_between(earlier: Column, later: Column) -> Column:
    """Time between two timestamps in hours, to the microsecond."""
    passed = later - earlier
    seconds = (
        F.extract(F.lit("DAY"), passed) * 86_400
        + F.extract(F.lit("HOUR"), passed) * 3_600
        + F.extract(F.lit("MINUTE"), passed) * 60
        + F.extract(F.lit("SECOND"), passed).cast("double")
    )
    return seconds / 3_600


def impossible_travel(payment: DataFrame, max_speed: float = MAX_SPEED) -> DataFrame:
    """Pairs of consecutive payments of a card that need more than max_speed.

    Payments without card or time, or with a place outside the valid range,
    are left out; copies count once.  Payments at the same time are ordered by
    id and place.  Declined payments count: a copied card is often declined.
    """
    used = payment.where(
        F.col("credit_card_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("lat").between(-90, 90)
        & F.col("longitude").between(-180, 180)
    ).select(
        "credit_card_id",
        F.to_date("timestamp").alias("day"),
        F.struct("timestamp", "id", "lat", "longitude").alias("later"),
    )
    in_day = Window.partitionBy("credit_card_id", "day").orderBy("later")
    same_day = used.distinct().select(
        "credit_card_id", F.lag("later").over(in_day).alias("earlier"), "later"
    )
    by_day = Window.partitionBy("credit_card_id").orderBy("day")
    next_day = (
        used.groupBy("credit_card_id", "day")
        .agg(F.min("later").alias("first"), F.max("later").alias("last"))
        .select(
            "credit_card_id", F.lag("last").over(by_day).alias("earlier"), F.col("first").alias("later")
        )
    )
    pairs = same_day.unionByName(next_day).where(F.col("earlier").isNotNull())
    distance = great_circle_km(
        F.col("earlier.lat"), F.col("earlier.longitude"), F.col("later.lat"), F.col("later.longitude")
    )
    return pairs.select(
        "credit_card_id",
        F.col("earlier.id").alias("previous_id"),
        F.col("later.id").alias("id"),
        F.col("later.timestamp").alias("timestamp"),
        distance.alias("distance_km"),
        hours_between(F.col("earlier.timestamp"), F.col("later.timestamp")).alias("hours"),
    ).where((F.col("distance_km") > NEAR_KM) & (F.col("distance_km") > F.col("hours") * max_speed))


def run_impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    return impossible_travel(*read_tables(spark, root, "payment"))


IMPOSSIBLE_TRAVEL_SQL = """
WITH used AS (
  SELECT DISTINCT id, credit_card_id, timestamp, lat, longitude FROM payment
  WHERE credit_card_id IS NOT NULL AND timestamp IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
  SELECT *, lag(id) OVER w AS previous_id, lag(timestamp) OVER w AS t,
         lag(lat) OVER w AS a, lag(longitude) OVER w AS o
  FROM used
  WINDOW w AS (PARTITION BY credit_card_id ORDER BY timestamp, id NULLS FIRST, lat, longitude)
), measured AS (
  SELECT credit_card_id, previous_id, id, timestamp,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - a) / 2), 2)
           + cos(radians(a)) * cos(radians(lat)) * pow(sin(radians(longitude - o) / 2), 2)))) AS distance_km,
         (epoch_us(timestamp) - epoch_us(t)) / 3.6e9 AS hours
  FROM pairs WHERE t IS NOT NULL
)
SELECT * FROM measured WHERE distance_km > 1 AND distance_km > 900 * hours
"""
