"""Market insights over the current listings: serving table, value for money,
price statistics per city, transit nearness, amenities and a price model.

Per-city statistics are aggregations with map-side partial aggregation, so a city
holding a large share of the listings is reduced before any shuffle.  The exact
median aggregates to distinct (city, price) counts first and ranks only those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propwatch.functions import text as tx
from propwatch.operators.keys import latest_per_key
from propwatch.session import shared_dir

SERVING_COLUMNS = ["propertyDetails_id", "price", "living_area", "rooms", "property_type", "offer_type",
                   "city", "radius", "search_date", "locality", "latitude", "longitude", "title", "price_per_m2"]


def serving_table(current: DataFrame) -> DataFrame:
    """Typed scalar columns of each current listing plus price per square metre."""
    ppm = F.when(F.col("living_area") > 0, F.col("price").cast("double") / F.col("living_area").cast("double"))
    return (current.withColumn("locality", tx.collapse_spaces(F.col("locality")))
            .withColumn("price_per_m2", ppm).select(*SERVING_COLUMNS))


def value_for_money(serving: DataFrame, k: int = 10) -> DataFrame:
    """Per city the ``k`` listings with the lowest price per m² (ties by id)."""
    rows = serving.where(F.col("price_per_m2").isNotNull() & (F.col("price") > 0))
    w = Window.partitionBy("city").orderBy(F.col("price_per_m2").asc(), F.col("propertyDetails_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", "rank", "propertyDetails_id", "price", "living_area", "price_per_m2")


def exact_median(df: DataFrame, group: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact median per group (mean of the two middle values when the count is even).

    A quantile sketch (bounded memory, partial aggregation) brackets the median in a
    narrow band [lo, hi] per group; only the values inside the band are ranked, so
    no task sorts a whole large group.  Ranks inside the band are offset by the
    count of values below ``lo``.
    """
    eps = 10.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(group, value)
    bounds = (vals.groupBy(group)
              .agg(F.count(F.lit(1)).alias("__n"),
                   F.percentile_approx(value, [0.5 - eps, 0.5 + eps], accuracy).alias("__q"))
              .select(group, "__n", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi")))
    marked = vals.join(bounds, group)
    below = marked.groupBy(group).agg(F.count_if(F.col(value) < F.col("__lo")).alias("__below"))
    band = (marked.where((F.col(value) >= F.col("__lo")) & (F.col(value) <= F.col("__hi")))
            .groupBy(group, value).agg(F.count(F.lit(1)).alias("__c")))
    run = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (band.withColumn("__cum", F.sum("__c").over(run))
              .join(bounds.select(group, "__n"), group).join(below, group))
    lo_pos = F.floor((F.col("__n") + 1) / 2) - F.col("__below")
    hi_pos = F.floor(F.col("__n") / 2) + 1 - F.col("__below")
    return (ranked.groupBy(group)
            .agg(F.min(F.when(F.col("__cum") >= lo_pos, F.col(value))).alias("__a"),
                 F.min(F.when(F.col("__cum") >= hi_pos, F.col(value))).alias("__b"))
            .select(group, ((F.col("__a").cast("double") + F.col("__b").cast("double")) / 2).alias("median")))


def location_summary(current: DataFrame) -> DataFrame:
    """Per city: priced and unpriced counts, min, exact median and max price.

    The median reads its input several times, so the two columns are checkpointed first."""
    shared_dir(current.sparkSession)
    current = current.select("city", "price").checkpoint()
    stats = current.groupBy("city").agg(
        F.count("price").alias("n_priced"),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    med = exact_median(current, "city", "price").withColumnRenamed("median", "median_price")
    return (stats.join(med, "city", "left")
            .select("city", "n_priced", "n_unpriced", "min_price", "median_price", "max_price"))


def latest_stops(flat: DataFrame) -> DataFrame:
    """Per id, the search city and public-transport stops of its latest document.

    ``flat`` needs ``search_date`` beside the flattened columns.
    """
    rows = flat.where(F.col("propertyDetails_id").isNotNull())
    one = latest_per_key(rows, ["propertyDetails_id"],
                         [F.col("search_date").desc(), F.col("doc_name").desc()])
    return one.select("propertyDetails_id", F.col("propertyDetails_searchCity").alias("search_city"),
                      F.col("propertyDetails_commuteTimes_defaultPois_transportations").alias("stops"))


def transit_proximity(flat: DataFrame) -> DataFrame:
    """Per id, from its latest document: shortest transit time, nearest stop, stop count."""
    nearest = F.array_min(F.transform(F.filter("stops", lambda e: e["minutes"] == F.col("min_minutes")),
                                      lambda e: e["name"]))
    return (latest_stops(flat)
            .withColumn("min_minutes", F.array_min(F.transform("stops", lambda e: e["minutes"])))
            .withColumn("nearest_name", nearest)
            .withColumn("n_stops", F.coalesce(F.size("stops"), F.lit(0)).cast("int"))
            .select("propertyDetails_id", "search_city", "min_minutes", "nearest_name", "n_stops"))


def transit_type_share_by_city(flat: DataFrame) -> DataFrame:
    """Per city and kind of transport: the share of listings whose nearest stop is of that kind.

    Between stops equally near, the smallest name and then the smallest kind count. Listings without a
    nearest stop, or with one of unknown kind, count only in ``n_listings``."""
    timed = F.filter("stops", lambda e: e["minutes"].isNotNull())
    # Structs compare field by field with NULLs first; the flags put them last.
    nearest = F.array_min(F.transform(timed, lambda e: F.struct(
        e["minutes"], e["name"].isNull(), e["name"], e["transportType"].isNull(), e["transportType"].alias("type"))))
    counts = (latest_stops(flat).groupBy("search_city", nearest["type"].alias("transit_type"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.withColumn("n_listings", F.sum("n").over(Window.partitionBy("search_city")))
    return totals.where(F.col("transit_type").isNotNull()).withColumn("share", F.col("n") / F.col("n_listings"))


def commute_buckets(transit: DataFrame) -> DataFrame:
    """Listings per city in fixed travel-time bands to the nearest stop."""
    m = F.col("min_minutes")
    bucket = (F.when(m.isNull(), "none").when(m <= 5, "0-5").when(m <= 10, "6-10")
              .when(m <= 20, "11-20").otherwise("21+"))
    return transit.groupBy("search_city", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))


def amenity_share_by_city(current: DataFrame) -> DataFrame:
    """Per (city, tag): listings whose tags contain it, out of the city's listings."""
    totals = current.groupBy("city").agg(F.count(F.lit(1)).alias("n_listings"))
    tags = current.select("city", F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))
    counts = tags.groupBy("city", "tag").agg(F.count(F.lit(1)).alias("n_with_tag"))
    return (counts.join(totals, "city")
            .select("city", "tag", "n_with_tag", "n_listings",
                    (F.col("n_with_tag") / F.col("n_listings")).cast("double").alias("share")))


def rooms_band_price_per_area(serving: DataFrame) -> DataFrame:
    """Price per m² by whole-room band within each city."""
    rows = serving.where(F.col("price_per_m2").isNotNull() & F.col("rooms").isNotNull())
    return (rows.groupBy("city", F.floor("rooms").cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("price_per_m2").alias("avg_price_per_m2"),
                 F.min("price_per_m2").alias("min_price_per_m2"), F.max("price_per_m2").alias("max_price_per_m2")))


def price_per_area_quantiles(serving: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10/50/90 % quantiles of price per m² per city (bounded-memory sketch)."""
    q = F.percentile_approx("price_per_m2", [0.1, 0.5, 0.9], accuracy)
    return (serving.where(F.col("price_per_m2").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")))


def distinct_listings_approx(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listing ids per (search_date, city) with a HyperLogLog++ sketch."""
    return pairs.groupBy("search_date", "city").agg(F.approx_count_distinct("id", rsd).alias("approx_ids"))


@dataclass(frozen=True)
class PriceModel:
    """ln(price) = slopes times (ln(living area), rooms) plus a term for the city.

    ``cities`` has a row per city: the count and means of its listings, from which its term follows."""

    area: float
    rooms: float
    n_obs: int
    cities: DataFrame

    def city_term(self) -> Column:
        return F.col("mean_y") - self.area * F.col("mean_x1") - self.rooms * F.col("mean_x2")


def sale_listings(serving: DataFrame) -> DataFrame:
    """The listings that a price model can use, with x1 = ln(living area), x2 = rooms and y = ln(price)."""
    rows = serving.where((F.col("offer_type") == "buy") & (F.col("price") > 0)
                         & (F.col("living_area") > 0) & F.col("rooms").isNotNull())
    return rows.withColumns({"x1": F.log(F.col("living_area").cast("double")), "x2": F.col("rooms").cast("double"),
                             "y": F.log(F.col("price").cast("double"))})


def fit_prices(sales: DataFrame) -> PriceModel | None:
    """Least-squares fit over :func:`sale_listings`; None without any.

    Within a city its term is constant, so the slopes are those of the values centred by city: two
    equations over sums that Spark adds up, whatever the number of cities.
    """
    pairs = {"s11": ("x1", "x1"), "s12": ("x1", "x2"), "s22": ("x2", "x2"), "s1y": ("x1", "y"), "s2y": ("x2", "y")}
    shared_dir(sales.sparkSession)
    cities = (sales.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in ("x1", "x2", "y")],
        *[(F.covar_pop(a, b) * F.count(F.lit(1))).alias(name) for name, (a, b) in pairs.items()]).checkpoint())
    total = cities.agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in pairs]).first()
    if total["n"] is None:
        return None
    area, rooms = np.linalg.lstsq(np.array([[total["s11"], total["s12"]], [total["s12"], total["s22"]]]),
                                  np.array([total["s1y"], total["s2y"]]), rcond=None)[0].tolist()
    return PriceModel(area, rooms, total["n"], cities)


def price_factors_fit(spark: SparkSession, serving: DataFrame) -> DataFrame:
    """The terms of the price model, with the smallest city name as the baseline."""
    model, schema = fit_prices(sale_listings(serving)), "term string, coefficient double, n_obs bigint"
    if model is None:
        return spark.createDataFrame([], schema)
    terms = model.cities.select("city", model.city_term().alias("own"))
    base = terms.agg(F.min(F.struct("city", "own")).alias("b")).first()["b"]
    others = terms.where(~F.col("city").eqNullSafe(F.lit(base["city"]))).select(
        F.concat(F.lit("city="), "city").alias("term"), (F.col("own") - base["own"]).alias("coefficient"),
        F.lit(model.n_obs).alias("n_obs"))
    common = [("intercept", base["own"]), ("log_living_area", model.area), ("rooms", model.rooms)]
    return spark.createDataFrame([(*c, model.n_obs) for c in common], schema).union(others)


def attractive_offers(serving: DataFrame) -> DataFrame:
    """Every listing of the price model with the price that its area, rooms and city lead one to expect.

    A ``price_ratio`` below 1 means that it is cheaper than that."""
    sales = sale_listings(serving)
    model = fit_prices(sales)
    if model is None:
        expected = sales.withColumn("expected_price", F.lit(None).cast("double"))
    else:
        terms = model.cities.select(F.col("city").alias("known_city"), model.city_term().alias("own"))
        expected = sales.join(terms, F.col("city").eqNullSafe(F.col("known_city"))).withColumn(
            "expected_price", F.exp(F.col("own") + model.area * F.col("x1") + model.rooms * F.col("x2")))
    return expected.select("propertyDetails_id", "city", "price", "expected_price",
                           (F.col("price") / F.col("expected_price")).alias("price_ratio"))
