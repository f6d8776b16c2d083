"""Change detection cases: new, unchanged, re-priced, NULL and empty prices, repeats."""

from propwatch.operators import cdc


def scraped(spark, rows):
    return spark.createDataFrame(
        [(i, f"{i}-{p}", "zug", "10", p) for i, p in rows],
        "id string, fingerprint string, city string, radius string, last_normalized_price string")


def store(spark, rows, price_type="bigint"):
    return spark.createDataFrame(rows, f"propertyDetails_id bigint, propertyDetails_normalizedPrice {price_type}")


def test_change_cases(spark):
    s = scraped(spark, [("1", "100"), ("2", "200"), ("3", "290"), ("4", "400"), ("6", ""), ("7", "700"),
                        ("007", "700")])
    t = store(spark, [(2, 200), (3, 300), (4, None), (5, 500), (6, 600), (7, 700), (7, 710), (None, 100)])
    got = {r.id for r in cdc.new_or_changed(s, t).collect()}
    assert got == {"1", "3", "4", "6", "007"}


def test_double_prices_compare_as_integers(spark):
    s = scraped(spark, [("8", "800")])
    t = store(spark, [(8, 800.0)], "double")
    assert cdc.new_or_changed(s, t).count() == 0


def test_no_table_means_everything_is_new(spark):
    s = scraped(spark, [("1", "1"), ("2", "")])
    assert cdc.new_or_changed(s, None).count() == 2
    assert cdc.new_or_changed(s.where("false"), store(spark, [(1, 1)])).count() == 0


def test_by_id_variant_emits_per_differing_fingerprint(spark):
    s = scraped(spark, [("7", "700"), ("1", "100")])
    fps = cdc.stored_fingerprints(store(spark, [(7, 700), (7, 710), (7, 710)]))
    rows = sorted((r.id, r.stored_fingerprint) for r in cdc.new_or_changed_by_id(s, fps).collect())
    assert rows == [("1", None), ("7", "7-710")]


def test_changed_id_list_sorts_as_text(spark):
    s = scraped(spark, [("9", "1"), ("10", "1"), ("100", "1")])
    r = cdc.changed_id_list(s).first()
    assert (r.n_changed, r.id_list) == (3, "10, 100, 9")


def test_first_run_without_a_stored_table(spark, scratch):
    import datetime as dt
    import os
    import shutil

    from propwatch.plans import discovery
    from tests.conftest import tables

    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    shutil.copy(f"{tables('sf0.001')}/result_pages.parquet", folder)
    changes = discovery.change_set(spark, folder, dt.date(2026, 4, 14))
    scraped = discovery.scraped_on(spark, folder, dt.date(2026, 4, 14))
    assert changes.count() == scraped.count() > 0
