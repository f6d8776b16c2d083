"""Fields that no schema names reach the property table."""

import datetime as dt
import json
import os

import pytest

from propwatch.plans import loading


def write_tables(spark, folder, documents, store=True):
    """Made-up documents, uploaded on one day each, and a stored table with one listing."""
    rows = [(f"{i}.gz", dt.date(2026, 4, 1 + i), d if isinstance(d, str) else json.dumps(d), dt.datetime(2026, 4, 1 + i))
            for i, d in enumerate(documents)]
    spark.createDataFrame(rows, "doc_name string, search_date date, body string, uploaded_at timestamp_ntz").write.parquet(
        os.path.join(folder, "raw_documents.parquet"))
    if store:
        spark.createDataFrame([(1, 100, "260301"), (9, 900, "260301")], "propertyDetails_id bigint, propertyDetails_normalizedPrice "
                              "bigint, propertyDetails_searchDate string").write.parquet(os.path.join(folder, "property_store.parquet"))
    return folder


def listing(number, day="260401", **fields):
    return {"propertyDetails": {"id": number, "normalizedPrice": 10 * (number or 0), "searchDate": day, **fields}}


def values(df):
    return {(r.propertyDetails_id, r.column_name.removeprefix("propertyDetails_")): json.loads(r.value) for r in df.collect()}


def test_fields_of_every_kind_arrive(spark, scratch):
    folder = write_tables(spark, scratch, [
        listing(1, heat={"pump": {"kind": "air", "age": 3}, "none": {}}, images=[{"url": "a"}]),
        listing(2, heat="gas", **{"energy.label": "B", "lift": None}), listing(3, views=[1, {"a": None}], floorLevel="top"),
        listing(2, "260402", lift=True, area=10 ** 20), listing(None, lift=False), "no document", "[[1]]"])
    found = loading.load_new_api_fields(spark, folder, f"{scratch}/first")
    want = {(1, "heat_pump_kind"): "air", (1, "heat_pump_age"): 3, (3, "views"): [1, {"a": None}], (3, "floorLevel"): "top",
            (2, "lift"): True, (2, "area"): 10 ** 20}
    assert values(found) == want
    table = spark.table("propwatch.property")
    assert table.columns[:3] == ["propertyDetails_id", "propertyDetails_normalizedPrice", "propertyDetails_searchDate"]
    prices = {r[0]: r[1] for r in table.select("propertyDetails_id", "propertyDetails_normalizedPrice").collect()}
    assert prices == {1: 10, 2: 20, 3: 30, 9: 900}
    first = table.inputFiles()[0].rsplit("/", 1)[0]
    again = loading.load_new_api_fields(spark, folder, f"{scratch}/second", store=first)
    assert values(again) == want and spark.table("propwatch.property").columns == spark.read.parquet(first).columns


def test_first_load_without_a_stored_table(spark, scratch):
    folder = write_tables(spark, scratch, [listing(1, lift=True)], store=False)
    assert values(loading.load_new_api_fields(spark, folder, f"{scratch}/out")) == {(1, "lift"): True}


def test_two_fields_for_one_column_are_an_error(spark, scratch):
    folder = write_tables(spark, scratch, [listing(1, address={"street": "a"}, address_street="b")])
    with pytest.raises(ValueError, match="propertydetails_address_street"):
        loading.load_new_api_fields(spark, folder, f"{scratch}/out")
