"""Properties listed again under a new id, recognised by place and size or by a nearly unchanged description.

Descriptions are compared by their runs of five words. MinHash signatures cut into bands bring similar ones
together; each is then compared with two earlier ones of its band, never with all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwatch.functions import text as tx
from propwatch.session import shared_dir

ID = "propertyDetails_id"
RUN = 5                # words in a run
BANDS, ROWS = 16, 4    # two texts with a similarity of 0.7 agree in a band with a probability of 0.99
MIN_SIMILARITY = 0.7


def listings(latest: DataFrame) -> DataFrame:
    """(id, offer, place, runs) of each listing: its offer type, its place and size (NULL unless all is known), and
    hashes of the distinct runs of words in its description."""
    plain = lambda c: F.lower(tx.collapse_spaces(F.col(c)))
    words = F.array_remove(F.split(plain("propertyDetails_description"), r"\s+"), "")
    # The words are put into an array of their own, so that they are found once and not for every run.
    runs = F.transform(F.array(words), lambda w: F.when(F.size(w) >= RUN, F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size(w) - RUN), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN)])))))[0]
    place = [plain("propertyDetails_address_street"), plain("propertyDetails_address_postalCode"),
             F.col("propertyDetails_livingArea"), F.col("propertyDetails_numberOfRooms")]
    known = reduce(lambda a, b: a & b, [c.isNotNull() for c in place])
    return latest.where(F.col(ID).isNotNull()).select(
        F.col(ID).alias("id"), plain("propertyDetails_offerType").alias("offer"),
        F.when(known, F.struct(*[c.alias(f"p{i}") for i, c in enumerate(place)])).alias("place"),
        F.coalesce(runs, F.array().cast("array<bigint>")).alias("runs")).where("offer is not null")


def _earlier_by_place(own: DataFrame) -> DataFrame:
    """(id, earlier): each listing with the smallest id of its place."""
    same = own.where("place is not null")
    first = same.groupBy("offer", "place").agg(F.min("id").alias("earlier"))
    return same.select("id", "offer", "place").join(first, ["offer", "place"]).where("earlier < id").select("id", "earlier")


def _earlier_by_text(own: DataFrame) -> DataFrame:
    """(id, earlier): listings whose descriptions may be similar.

    Equal descriptions count as one, with the smallest id; of the different ones in a band, each meets the first and
    the one before it."""
    texts = own.where("size(runs) > 0").select("id", "offer", F.xxhash64(F.array_sort("runs")).alias("text"), "runs")
    first = texts.groupBy("offer", "text").agg(F.min_by(F.struct("id", "runs"), "id").alias("f")).select("offer", "text", "f.*").checkpoint()
    equal = texts.select("id", "offer", "text").join(first.select("offer", "text", F.col("id").alias("earlier")), ["offer", "text"]).where("earlier < id")
    signature = (first.select("id", "offer", F.explode("runs").alias("run")).groupBy("id", "offer")
                 .agg(*[F.min(F.xxhash64("run", F.lit(k))).alias(f"h{k}") for k in range(BANDS * ROWS)]))
    bands = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"h{b * ROWS + i}") for i in range(ROWS)]) for b in range(BANDS)])
    band = Window.partitionBy("offer", "band").orderBy("id")
    near = (signature.select("id", "offer", F.explode(bands).alias("band"))
            .select("id", F.array(F.first("id").over(band), F.lag("id").over(band)).alias("earlier"))
            .select("id", F.explode("earlier").alias("earlier")).where("earlier < id"))
    return equal.select("id", "earlier").unionByName(near.distinct())


def relisted_properties(latest: DataFrame) -> DataFrame:
    """One row per listing that matches an earlier id: that id, whether their place and size are the same, and how similar
    their descriptions are. ``latest`` holds each listing's latest flattened document.

    All matches by place are found, and nearly all by text alone."""
    shared_dir(latest.sparkSession)
    own = listings(latest).checkpoint()
    pairs = _earlier_by_place(own).unionByName(_earlier_by_text(own)).distinct()
    side = lambda name: own.select(F.col("id").alias(name), F.col("place").alias(f"{name}_place"), F.col("runs").alias(f"{name}_runs"))
    both = pairs.join(side("id"), "id").join(side("earlier"), "earlier")
    shared = F.size(F.array_intersect("id_runs", "earlier_runs"))
    all_runs = F.size("id_runs") + F.size("earlier_runs") - shared
    judged = both.select("id", "earlier", F.coalesce(F.col("id_place") == F.col("earlier_place"), F.lit(False)).alias("same_place"),
                         F.when(all_runs > 0, shared / all_runs).otherwise(0.0).alias("text_similarity"))
    best = judged.where(F.col("same_place") | (F.col("text_similarity") >= MIN_SIMILARITY)).groupBy("id").agg(
        F.max(F.struct("same_place", "text_similarity", (-F.col("earlier")).alias("latest"))).alias("b"))
    return best.select(F.col("id").alias(ID), (-F.col("b.latest")).alias("earlier_id"), "b.same_place", "b.text_similarity")
