"""Analyses checked against brute force: components, quantiles, distinct counts, the fit."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from propwatch.operators import graph
from propwatch.plans import analysis
from tests.conftest import tables


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, via in pairs:
        find(node)
        find(("v", via))
        parent[find(node)] = find(("v", via))
    groups = {}
    for node, _ in pairs:
        groups.setdefault(find(node), set()).add(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g if len(g) >= 2}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(60), rnd.randrange(70)) for _ in range(90)] + [(200 + i, 1000 + i) for i in range(30)]
    pairs += [(300 + i, 2000) for i in range(5)]  # one shared photo across a chain of relistings
    df = spark.createDataFrame(pairs, "node bigint, via bigint")
    labels = graph.connected_components(graph.star_edges(df, "node", "via"))
    sizes = labels.groupBy("label").count()
    got = {r.node: (r.label, r["count"]) for r in labels.join(sizes, "label").collect() if r["count"] >= 2}
    assert got == union_find_groups(pairs)


def test_quantiles_and_median(spark):
    folder = tables("sf0.01")
    serving = analysis.serving(spark, folder).where(F.col("price_per_m2").isNotNull()).collect()
    by_city = {}
    for r in serving:
        by_city.setdefault(r.city, []).append(r.price_per_m2)
    for r in analysis.price_per_area_quantiles(spark, folder).collect():
        vals = sorted(by_city[r.city])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
    current = analysis.current_rows(spark, folder).collect()
    prices = {}
    for r in current:
        prices.setdefault(r.city, []).append(r.price)
    for r in analysis.location_summary(spark, folder).collect():
        ps = [p for p in prices[r.city] if p is not None]
        assert r.median_price == (statistics.median(ps) if ps else None)


def test_distinct_estimate_within_five_percent(spark):
    folder = tables("sf0.01")
    exact = {(r.search_date, r.city): r.n for r in analysis.pg.pair_ids_prices(analysis.extracted_pages(spark, folder))
             .groupBy("search_date", "city").agg(F.count_distinct("id").alias("n")).collect()}
    for r in analysis.distinct_listings_approx(spark, folder).collect():
        e = exact[(r.search_date, r.city)]
        assert abs(r.approx_ids - e) <= 0.05 * e


def test_fit_matches_numpy(spark):
    folder = tables("sf0.01")
    rows = (analysis.serving(spark, folder)
            .where((F.col("offer_type") == "buy") & (F.col("price") > 0) & (F.col("living_area") > 0)
                   & F.col("rooms").isNotNull()).collect())
    cities = sorted({r.city for r in rows})
    x = np.array([[1.0, math.log(r.living_area), r.rooms] + [1.0 if r.city == c else 0.0 for c in cities[1:]]
                  for r in rows])
    y = np.array([math.log(r.price) for r in rows])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.term: (r.coefficient, r.n_obs) for r in analysis.price_factors_fit(spark, folder).collect()}
    terms = ["intercept", "log_living_area", "rooms"] + [f"city={c}" for c in cities[1:]]
    assert sorted(got) == sorted(terms)
    for t, w in zip(terms, want):
        assert got[t][0] == pytest.approx(w, rel=1e-6, abs=1e-8)
        assert got[t][1] == len(rows)
    expected = dict(zip([r.propertyDetails_id for r in rows], np.exp(x @ want)))
    offers = analysis.attractive_offers(spark, folder).collect()
    assert sorted(r.propertyDetails_id for r in offers) == sorted(expected)
    for r in offers:
        assert r.expected_price == pytest.approx(expected[r.propertyDetails_id], rel=1e-6)
        assert r.price_ratio == pytest.approx(r.price / r.expected_price)


def test_offers_without_sales_and_without_city(spark):
    rows = [(1, "buy", 900, 50, 2.0, None), (2, "buy", 1200, 60, 2.5, None), (3, "buy", 700, 40, 1.0, "zug"), (4, "rent", 9, 9, 1.0, "zug")]
    df = spark.createDataFrame(rows, "propertyDetails_id bigint, offer_type string, price bigint, living_area bigint, rooms double, city string")
    got = {r.propertyDetails_id: r.price_ratio for r in analysis.ins.attractive_offers(df).collect()}
    assert sorted(got) == [1, 2, 3] and got[3] == pytest.approx(1)
    assert math.log(got[1]) + math.log(got[2]) == pytest.approx(0)
    assert analysis.ins.attractive_offers(df.where("price < 10")).collect() == []


def test_nearest_transit_kind_with_ties_and_gaps(spark):
    import datetime as dt

    stops = {1: [(5, "b", "bus"), (5, "a", "tram"), (None, "0", "boat")], 2: [(3, None, "bus"), (3, "z", None)],
             3: None, 4: [(2, "a", "train"), (2, "a", "bus")], 5: [(1, "a", "tram")]}
    rows = [(i, f"{i}", dt.date(2026, 4, 1), "zug" if i < 5 else None, s) for i, s in stops.items()]
    rows.append((1, "0", dt.date(2026, 3, 1), "bern", [(1, "a", "boat")]))
    df = spark.createDataFrame(rows, "propertyDetails_id bigint, doc_name string, search_date date, propertyDetails_searchCity string, "
                               "propertyDetails_commuteTimes_defaultPois_transportations array<struct<minutes:bigint,name:string,transportType:string>>")
    got = {tuple(r) for r in analysis.ins.transit_type_share_by_city(df).collect()}
    assert got == {("zug", "tram", 1, 4, 0.25), ("zug", "bus", 1, 4, 0.25), (None, "tram", 1, 1, 1.0)}


def test_exact_median_with_a_hot_group_and_ties(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randrange(50)) for _ in range(20000)] + [("hot", None)] * 5
    rows += [(f"g{i}", rnd.randrange(10 ** 6)) for i in range(300) for _ in range(rnd.randrange(1, 6))]
    rows += [("one", 5), ("two", 1), ("two", 4)]
    df = spark.createDataFrame(rows, "city string, price bigint")
    got = {r.city: r.median for r in analysis.ins.exact_median(df, "city", "price").collect()}
    want = {}
    for c, p in rows:
        if p is not None:
            want.setdefault(c, []).append(p)
    assert got == {c: float(statistics.median(v)) for c, v in want.items()}


def test_price_history_spells(spark):
    import datetime as dt
    from propwatch.operators import history

    d = [dt.date(2026, 4, 10 + i) for i in range(5)]
    rows = [("1", d[0], "100", "a"), ("1", d[1], "100", "a"), ("1", d[3], "90", "b"), ("1", d[4], "100", "b"),
            ("2", d[0], "", "a"), ("2", d[2], "50", "a")]
    df = spark.createDataFrame(rows, "id string, search_date date, last_normalized_price string, city string")
    got = sorted(tuple(r) for r in history.listing_price_history(df).collect())
    assert got == [("1", 1, 100, d[0], d[1], 2, "a"), ("1", 2, 90, d[3], d[3], 1, "b"),
                   ("1", 3, 100, d[4], d[4], 1, "b"), ("2", 1, 50, d[2], d[2], 1, "a")]
