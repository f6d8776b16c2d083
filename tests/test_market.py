"""Market jobs on made-up listings and documents, against plain Python."""

import datetime as dt
import math
import random
import statistics

import numpy as np
from pyspark.sql import functions as F

from propwatch.operators import levels, nearby, trends

DAY = lambda n: dt.date(2026, 4, 1) + dt.timedelta(n)


def around(rows, radius):
    """Neighbours by the haversine formula."""
    out = {}
    for i, offer, _, value, lat, lon in rows:
        own = []
        for j, other, _, v, la, lo in rows:
            p, q = math.radians(lat), math.radians(la)
            h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(lon - lo) / 2) ** 2
            if i != j and offer == other and 2 * 6371 * math.asin(min(1, math.sqrt(h))) <= radius:
                own.append(v)
        out[i] = (len(own), statistics.median(own) if own else None)
    return out


def test_neighbours_in_crowds_at_poles_and_across_the_date_line(spark, monkeypatch):
    rng = random.Random(1)
    places = [(47.0, 8.0)] * 60 + [(47 + rng.gauss(0, 0.05), 8 + rng.gauss(0, 0.05)) for _ in range(150)]
    places += [(rng.uniform(-0.1, 0.1), rng.choice([-180, 180]) * (1 - 2e-4 * rng.random())) for _ in range(30)]
    places += [(90 - rng.random() / 20, rng.uniform(-180, 180)) for _ in range(30)] + [(10.0, 10.0), (-0.0, 20.0), (0.0, 20.0)]
    rows = [(i, rng.choice(["buy", "buy", "rent"]), 1, float(rng.randint(1, 40)), *p) for i, p in enumerate(places)]
    odd = [(1000, None, 1, 1.0, 47.0, 8.0), (1001, "buy", None, 1.0, 47.0, 8.0), (1002, "buy", 1, None, 47.0, 8.0), (1003, "buy", 1, 1.0, None, 8.0)]
    df = spark.createDataFrame(rows + odd, "propertyDetails_id long, offer_type string, price long, price_per_m2 double, latitude double, longitude double")
    for radius, parts in ((5.0, 1 << 13), (5.0, 7), (0.0, 50), (30000.0, 50)):
        monkeypatch.setattr(nearby, "PLACES", parts)
        got = {r[0]: (r["n_nearby"], r["nearby_median"]) for r in nearby.nearby_price_comparison(df, radius).collect()}
        assert got == around(rows, radius), (radius, parts)


def test_panel_knows_only_what_was_known_on_the_day(spark):
    scraped = spark.createDataFrame([(DAY(n), "7", "x", p) for n, p in ((1, "100"), (3, ""), (5, "9" * 30), (6, "50"))] + [(DAY(3), "8", "x", "1")],
                                    "search_date date, id string, city string, last_normalized_price string")
    states = spark.createDataFrame([("7", DAY(3), 0, None, 10.0, 1.0, "old"), ("7", DAY(3), 1, "a", 20.0, None, "flat"), ("7", DAY(3), 1, "b", 25.0, None, None),
                                    ("7", DAY(6), 0, None, 0.0, 2.0, "flat"), ("9", DAY(1), 1, "c", 1.0, 1.0, "x")],
                                   "id string, state_date date, rank int, doc_name string, living_area double, rooms double, property_type string")
    got = {(r["id"], r["search_date"]): tuple(r)[3:] for r in trends.market_panel(scraped, states).collect()}
    assert got == {("7", DAY(1)): (100, None, None, None, None, None), ("7", DAY(3)): (None, DAY(3), 25.0, None, None, None),
                   ("7", DAY(5)): (None, DAY(3), 25.0, None, None, None), ("7", DAY(6)): (50, DAY(6), 0.0, 2.0, "flat", None),
                   ("8", DAY(3)): (1, None, None, None, None, None)}


def test_price_index_recovers_a_planted_trend(spark):
    rng, trend = random.Random(2), [0.0, 0.1, 0.05, 0.3, 0.2]
    rows = []
    for i in range(60):
        base = rng.uniform(11, 14)
        for n in sorted(rng.sample(range(5), rng.randint(1, 3))):
            rows.append((i, DAY(n), "buy", base + trend[n]))
    rows += [(100, DAY(9), "buy", 5.0), (101, DAY(9), "buy", 6.0), (101, DAY(10), "buy", 6.5), (0, DAY(0), "rent", 1.0), (None, DAY(0), "buy", 1.0)]
    # Prices as whole numbers would hide the exact trend, so they are scaled up.
    flat = spark.createDataFrame([(i, d, o, round(math.exp(y + 20))) for i, d, o, y in rows],
                                 "propertyDetails_id long, search_date date, propertyDetails_offerType string, propertyDetails_normalizedPrice long")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "propertyDetails_id long, group_id long")
    got = {r["search_date"]: r for r in trends.asking_price_index(flat.where("propertyDetails_id not in (1, 2) or propertyDetails_id is null"), groups).collect()}
    assert [round(got[DAY(n)]["price_index"], 6) for n in range(5)] == [round(100 * math.exp(t), 6) for t in trend]
    assert got[DAY(9)]["price_index"] is None and got[DAY(10)]["price_index"] is None and got[DAY(9)]["n_docs"] == 2
    # With two ids as one property the result is that of plain least squares.
    got = {r["search_date"]: r["price_index"] for r in trends.asking_price_index(flat, groups).collect()}
    own = [(1 if i == 2 else i, d, y) for i, d, o, y in rows if o == "buy" and i is not None and d < DAY(9)]
    ids, x = sorted({i for i, _, _ in own}), []
    for i, d, _ in own:
        x.append([i == j for j in ids] + [d == DAY(n) for n in range(1, 5)])
    effect = np.linalg.lstsq(np.array(x, float), np.array([y for _, _, y in own]), rcond=None)[0][-4:]
    assert np.allclose([got[DAY(n)] for n in range(1, 5)], 100 * np.exp(effect))
    assert trends.asking_price_index(flat.limit(0), groups).collect() == []


def test_price_levels_are_near_exact_quantiles_at_every_level(spark):
    rng = random.Random(3)
    rows = [(DAY(rng.randrange(4)), rng.choice("ab"), rng.choice(["1", "2", None]), rng.choice([" Bad  Ort", "bad ort", None]), rng.choice(["buy", None]),
             rng.randint(1, 10**6), float(rng.randint(1, 3))) for _ in range(9000)]
    flat = spark.createDataFrame(rows + [(DAY(0), "a", "1", "x", "buy", 0, 1.0), (DAY(0), "a", "1", "x", "buy", 1, None)],
                                 "search_date date, propertyDetails_searchCity string, propertyDetails_address_postalCode string, "
                                 "propertyDetails_address_locality string, propertyDetails_offerType string, propertyDetails_normalizedPrice long, "
                                 "propertyDetails_livingArea double")
    days = levels.daily_price_summaries(flat).where(F.col("search_date") > DAY(0))
    got = levels.price_levels_by_place(days).collect()
    groups = {}
    for day, city, code, place, offer, price, area in rows:
        if day > DAY(0):
            full = (city, code, place and "bad ort")
            for level, n in levels.LEVELS.items():
                groups.setdefault((level, *full[:n], *[None] * (3 - n), offer), []).append(price / area)
    assert {tuple(r)[:5]: r["n"] for r in got} == {k: len(v) for k, v in groups.items()} and len(got) == len(groups)
    for r in got:
        own = sorted(groups[tuple(r)[:5]])
        for q, v in ((0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])):
            low, high = np.searchsorted(own, v) + 1, np.searchsorted(own, v, "right")
            rank = math.ceil(q * len(own))
            assert v in own and max(low - rank, rank - high, 0) <= 0.01 * len(own) + 1
