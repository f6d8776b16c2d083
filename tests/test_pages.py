"""Page extraction on small hand-built pages, including irregular markup."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from propwatch.functions import text as tx
from propwatch.operators import pages as pg

# A made-up result page for the test.
SAMPLE = """<html><body>
<a href="/en/about">About</a><h3>Search results</h3>
<a href="/en/d/flat-buy-zug/7000001?s=2"><h3><span>4.5 rooms, 120 m²</span>, CHF 1,250,000.—</h3></a>
<a class="card" href="/en/d/house-buy-baar/7000002"><h3>EUR 950,000.—</h3></a>
<a href="/en/buy/zug?pn=2&amp;r=10">2</a><a href="/en/buy/zug?r=10&amp;pn=12">12</a>
</body></html>"""


def page_rows(spark, pages):
    rows = [(f"/x/230501_real_estate_data_zug_10_km_part_{n}.html", dt.date(2023, 5, 1), "zug", "10", n, h,
             dt.datetime(2023, 5, 1, 6)) for n, h in pages]
    return spark.createDataFrame(rows, "file_path string, search_date date, city string, radius string, "
                                       "page_no int, html string, landed_at timestamp_ntz")


def test_sample_page(spark):
    pages = page_rows(spark, [(1, SAMPLE)])
    pairs = pg.pair_ids_prices(pages).orderBy("pos").collect()
    assert [(r.id, r.price) for r in pairs] == [("7000001", "1250000"), ("7000002", "950000")]
    assert pg.last_page_number(pages).first().last_page == 12


def test_irregular_links(spark):
    # Made-up irregular markup for the test.
    html = ("<!-- <a href='/en/d/x/1'> --><script>var a='<a href=\"/en/d/y/2\">'</script>"
            "<A\nHREF = '/en/d/4-rooms/7000003'>x</A><a href=/en/download>d</a><a name=x>no href</a>"
            "<a data-href='/en/d/z/5' href=\"/en/d/q/7000004\">y</a><style>a{}</style>")
    pages = page_rows(spark, [(1, html)])
    links = [r.href for r in pg.page_links(pages).orderBy("pos").collect()]
    assert links == ["/en/d/4-rooms/7000003", "/en/download", "/en/d/q/7000004"]
    assert [r.id for r in pg.listing_ids(pages).orderBy("pos").collect()] == ["4", "7000004"]
    assert pg.last_page_number(pages).first().last_page == 1


@pytest.mark.parametrize("heading,clean,legacy", [
    ("CHF 1,250,000.—", "1250000", "1250000"),
    ("4.5 rooms, 120 m², CHF 1,250,000.—", "1250000", "1250000"),
    ("CHF 1’250’000.—", "1250000", "1250000"),
    ("EUR 950,000.—", "950000", "950000"),
    ("CHF 1,250,000", "1250000", "125000"),
    ("CHF1,250,000.—", "1250000", "250000"),
    ("4.5 rooms, 120 m², EUR 950,000.—", "950000", "120950000"),
    ("CHF 1,250,000.— incl. 2 garages", "1250000", "12500002"),
    ("CHF 2,450.50", "2450", "24505"),
    ("CHF on request", "", ""),
    ("CHF 1,250,000.â\u0080\u0094", "1250000", "1250000"),
    ("CHF 1,250,000.—", "1250000", "1250000"),
])
def test_price_headings(spark, heading, clean, legacy):
    df = spark.createDataFrame([(heading,)], "h string")
    r = df.select(tx.heading_price(F.col("h")).alias("p"), tx.heading_price_legacy(F.col("h")).alias("l")).first()
    assert (r.p, r.l) == (clean, legacy)


def test_unpairable_pages_are_rejected(spark):
    two_ids_one_price = ('<a href="/en/d/a/11"><h3>CHF 5</h3></a><a href="/en/d/b/12"><h3>Price on request</h3></a>')
    one_id_two_prices = '<h3>CHF 9 stray</h3><a href="/en/d/a/13"><h3>CHF 7</h3></a>'
    pages = page_rows(spark, [(1, two_ids_one_price), (2, one_id_two_prices), (3, "<p>empty</p>")])
    rej = {(r.page_no, r.n_ids, r.n_prices) for r in pg.rejected_pages(pages).collect()}
    assert rej == {(1, 2, 1), (2, 1, 2)}
    assert pg.pair_ids_prices(pages).count() == 0


def test_latest_occurrence_wins(spark):
    p1 = '<a href="/en/d/a/21"><h3>CHF 100</h3></a>'
    p2 = '<a href="/en/d/a/21"><h3>CHF 90</h3></a>'
    pages = page_rows(spark, [(1, p1), (2, p2)])
    rows = pg.scraped_from_pages(pages).collect()
    assert [(r.id, r.fingerprint, r.last_normalized_price) for r in rows] == [("21", "21-90", "90")]


def test_page_scan_keeps_latest_landing_and_skips_other_names(spark):
    rows = [(1, "/l/html/260414_real_estate_data_a-b_5_km_part_1.html", "cut", dt.datetime(2026, 4, 14, 6)),
            (2, "/l/html/260414_real_estate_data_a-b_5_km_part_1.html", "full", dt.datetime(2026, 4, 15, 1)),
            (2, "/l/html/260414_real_estate_data_a-b_5_km_part_1.html", "full", dt.datetime(2026, 4, 15, 1)),
            (3, "/l/html/notes about pages.html", "x", dt.datetime(2026, 4, 14, 6)),
            (4, "/l/html/261399_real_estate_data_a_5_km_part_1.html", "bad date", dt.datetime(2026, 4, 14, 6))]
    df = spark.createDataFrame(rows, "page_id bigint, file_path string, html string, landed_at timestamp_ntz")
    out = pg.page_scan(df).collect()
    assert [(r.html, r.city, r.radius, r.page_no, r.search_date) for r in out] == [
        ("full", "a-b", "5", 1, dt.date(2026, 4, 14))]


def test_search_page_urls_count_from_one(spark):
    searches = spark.createDataFrame([("https://h/en/buy/", "zug", "10"), ("https://h/en/buy/", "zug", "10"),
                                      ("https://h/en/rent/", "baar", "5")], "base_url string, city string, radius string")
    last = spark.createDataFrame([(dt.date(2023, 5, 1), "zug", "10", 3)],
                                 "search_date date, city string, radius string, last_page int")
    urls = pg.search_page_urls(searches, last, dt.date(2023, 5, 1)).collect()
    got = sorted((r.city, r.page_no, r.url) for r in urls)
    assert got == [("baar", 1, "https://h/en/rent/baar?pn=1&r=5&map=1"),
                   ("zug", 1, "https://h/en/buy/zug?pn=1&r=10&map=1"),
                   ("zug", 2, "https://h/en/buy/zug?pn=2&r=10&map=1"),
                   ("zug", 3, "https://h/en/buy/zug?pn=3&r=10&map=1")]


def test_legacy_mode_scrapes_with_the_original_rule(spark):
    html = '<a href="/en/d/a/31"><h3>4.5 rooms, 120 m², EUR 950,000.—</h3></a>'
    pages = page_rows(spark, [(1, html)])
    assert pg.scraped_from_pages(pages).first().last_normalized_price == "950000"
    assert pg.scraped_from_pages(pages, price_mode="legacy").first().last_normalized_price == "120950000"


def test_truncated_pages(spark):
    # Made-up pages for the test: one complete, one cut off mid-card.
    pages = page_rows(spark, [(1, SAMPLE + "\n  "), (2, SAMPLE[:120])])
    assert [r.page_no for r in pg.truncated_pages(pages).collect()] == [2]
