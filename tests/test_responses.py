"""Fetch outcomes, body validation and stamping, checked against plain Python."""

import datetime as dt
import json


from propwatch.operators import responses as rs

D = dt.date(2026, 4, 14)
T0 = dt.datetime(2026, 4, 14, 8)
# A made-up detail body for the test.
GOOD = json.dumps({"propertyDetails": {"id": 1, "normalizedPrice": 5, "searchCity": "old", "x": None,
                                       "description": "Zürich – 4½ Zimmer"}, "viewData": None})


def responses(spark, rows):
    return spark.createDataFrame(
        [(i, f"{k}", D, a, s, T0 + dt.timedelta(minutes=i), b) for i, (k, a, s, b) in enumerate(rows)],
        "response_id bigint, id string, run_date date, attempt int, status_code int, fetched_at timestamp_ntz, "
        "body string")


def test_outcome_rules(spark):
    df = responses(spark, [("a", 1, 200, GOOD), ("b", 1, 503, None), ("b", 2, 200, GOOD), ("c", 1, 503, None),
                           ("c", 2, 503, None), ("d", 1, 404, None), ("e", 1, 500, None), ("e", 2, 200, GOOD),
                           ("f", 2, 200, GOOD), ("a", 1, 200, GOOD)])
    got = {r.id: (r.outcome, r.status_1, r.status_2, r.body is not None)
           for r in rs.response_outcomes(df).collect()}
    assert got == {"a": ("ok", 200, None, True), "b": ("ok_after_retry", 503, 200, True),
                   "c": ("failed", 503, 503, False), "d": ("failed", 404, None, False),
                   "e": ("failed", 500, 200, False), "f": ("failed", None, 200, False)}


def test_body_reasons(spark):
    # Deliberately broken bodies, made up for the test.
    bodies = [("ok", GOOD), ("trunc", GOOD[:40]), ("html", "<html>503</html>"), ("null", None),
              ("nopd", '{"viewData": {}}'), ("pdnull", '{"propertyDetails": null}'),
              ("pdstr", '{"propertyDetails": "{\\"id\\": 1}"}'), ("array", "[1, 2]"), ("tail", GOOD + " x")]
    df = spark.createDataFrame([(k, D, "ok", 200, None, b) for k, b in bodies],
                               "id string, run_date date, outcome string, status_1 int, status_2 int, body string")
    got = {r.id: r.reason for r in rs.accepted_bodies(df).collect()}
    assert got == {"ok": None, "trunc": "unparsable", "html": "unparsable", "null": "unparsable",
                   "nopd": "no_property_details", "pdnull": "no_property_details", "pdstr": "no_property_details",
                   "array": "unparsable", "tail": "unparsable"}


def test_stamping_replaces_four_fields_and_keeps_the_rest(spark):
    df = spark.createDataFrame([("1", "zug", "10", "0", "ok", GOOD)],
                               "id string, city string, radius string, last_normalized_price string, "
                               "outcome string, body string")
    row = rs.stamp_search_context(df, D).first()
    doc = json.loads(row.document)
    want = json.loads(GOOD)
    want["propertyDetails"].update(propertyId="1", searchCity="zug", searchRadius="10", searchDate="260414")
    assert doc == want
    named = rs.detail_documents(df, D).first()
    assert (named.doc_name, named.normalized_price) == ("1_260414_zug_10km.gz", 5)


def test_price_gap_nulls_compare_equal(spark):
    rows = [("1", "zug", "10", "5", "ok", GOOD), ("2", "zug", "10", "", "ok", '{"propertyDetails": {}}'),
            ("3", "zug", "10", "7", "ok", GOOD)]
    df = spark.createDataFrame(rows, "id string, city string, radius string, last_normalized_price string, "
                                     "outcome string, body string")
    got = sorted((r.id, r.page_price, r.api_price, r.gap) for r in rs.page_vs_detail_price_gap(df).collect())
    assert got == [("3", 7, 5, -2)]
