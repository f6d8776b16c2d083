"""Listings compared with those around them, wherever search areas end.

The globe is cut into cubes a few radii wide. Each task gets the places of one cube and all listings that can be
near them, and takes the medians itself, so that no pair of listings is ever written or shuffled. Places in a
crowded cube are dealt out over several tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propwatch.session import shared_dir

EARTH_KM = 6371.0
PLACES = 1 << 13       # places that one task compares at most, on average
BLOCK = 1 << 22        # distances that it holds at a time

PLACE = ["offer_type", "latitude", "longitude"]
AXES = ["x", "y", "z"]


def _on_sphere(df: DataFrame) -> DataFrame:
    """Adds the place on a sphere of radius 1 as ``x``, ``y`` and ``z``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _in_cubes(df: DataFrame, width: float, reach: float) -> DataFrame:
    """Each row once for every cube that comes within ``reach`` of its place."""
    for axis in AXES:
        steps = F.sequence(F.floor((F.col(axis) - reach) / width), F.floor((F.col(axis) + reach) / width))
        df = df.withColumn(f"cube_{axis}", F.explode(steps))
    return df.withColumn("cube", F.struct(*[F.col(f"cube_{a}").alias(a) for a in AXES]))


def _middle_prices(places: pa.Table, others: pa.Table, chord: float) -> pa.Table:
    """For each place the number of listings near it and, of their sorted prices, the three that a median can come
    from when one listing is left out."""
    xyz = lambda t: np.stack([t[a].to_numpy() for a in ("x", "y", "z")], axis=1)
    order = np.argsort(others["price_per_m2"].to_numpy(), kind="stable")
    price, weight, there, here = others["price_per_m2"].to_numpy()[order], others["n"].to_numpy()[order], xyz(others)[order], xyz(places)
    centre = here.mean(axis=0)                         # small numbers keep short distances exact
    here, there = here - centre, there - centre
    count, middle = np.zeros(len(here), np.int64), np.full((len(here), 3), np.nan)
    step = max(1, BLOCK // max(1, len(there)))
    for i in range(0, len(here), step):
        own = here[i:i + step]
        apart = (own**2).sum(1)[:, None] + (there**2).sum(1) - 2 * own @ there.T
        so_far = np.cumsum(np.where(apart <= chord**2, weight, 0), axis=1)
        n = count[i:i + step] = so_far[:, -1]
        for k in range(3):                             # counted from 0, in the list without one listing
            rank = np.maximum(n - 2, 0) // 2 + k
            place = (so_far <= rank[:, None]).sum(axis=1)
            middle[i:i + step, k] = np.where(place < len(price), price[np.minimum(place, len(price) - 1)], np.nan)
    return pa.table({**{c: places[c] for c in PLACE}, "n": pa.array(count), **{f"p{k}": pa.array(middle[:, k]) for k in range(3)}})


def nearby_price_comparison(serving: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Each listing's price per square metre beside the median of those with its offer type within ``radius_km``.

    Listings without a place, price or offer type are left out. Those at one place share one search, so that it
    matters little how many there are. A task holds about 40 bytes for each different price around its places."""
    rows = serving.where("price > 0 and price_per_m2 is not null and latitude is not null and longitude is not null and offer_type is not null")
    shared_dir(rows.sparkSession)
    rows = rows.select("propertyDetails_id", *PLACE, "price_per_m2").checkpoint()
    chord = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)
    reach, width = chord * (1 + 1e-9) + 1e-12, 4 * chord + 1e-9
    chord += 1e-13                                     # listings at one place are near at any radius
    home = F.struct(*[F.floor(F.col(a) / width).alias(a) for a in AXES])
    places = _on_sphere(rows.select(*PLACE).distinct()).withColumn("cube", home)
    sizes = places.groupBy("offer_type", "cube").agg(F.ceil(F.count(F.lit(1)) / PLACES).alias("parts"))
    asked = places.join(sizes, ["offer_type", "cube"]).withColumn("part", F.pmod(F.xxhash64("latitude", "longitude"), "parts"))
    others = _in_cubes(_on_sphere(rows.groupBy(*PLACE, "price_per_m2").agg(F.count(F.lit(1)).alias("n"))), width, reach)
    others = others.join(sizes, ["offer_type", "cube"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    key = ["offer_type", "cube", "part"]
    asked = asked.toDF(*asked.columns)                 # both sides come from the same rows
    found = (asked.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(
        lambda a, b: _middle_prices(a, b, chord),
        "offer_type string, latitude double, longitude double, n bigint, p0 double, p1 double, p2 double"))
    # Without the listing itself, all prices from its own on move down by one.
    own, n = F.col("price_per_m2"), F.col("n") - 1
    low = F.when(own <= F.col("p0"), F.col("p1")).otherwise(F.col("p0"))
    high = F.when(n % 2 == 1, low).otherwise(F.when(own <= F.col("p1"), F.col("p2")).otherwise(F.col("p1")))
    median = F.when(n > 0, (low + high) / 2)
    return rows.join(found, PLACE).select("propertyDetails_id", "offer_type", "price_per_m2", n.alias("n_nearby"), median.alias("nearby_median"),
                                          (own / median).alias("ratio_to_nearby"))
