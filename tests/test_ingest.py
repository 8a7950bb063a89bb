"""Export load: invariants on the given tables, and the abort rules on small built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from palletwise import jobs
from palletwise.plans.ingest import LoadCheckError, header_conflicts, ingest, load_export
from palletwise.schemas import EXPORT_ROWS, PRODUCTS
from palletwise.sources.tables import read_export, read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rows_in_equal_clean_plus_rejected(spark, sf):
    root = data_dir(sf)
    result = ingest(read_export(spark, root), read_table(spark, root, "products"))
    m = result.metrics.first()
    assert m["rejected"] + m["clean"] == m["rows_read"] == read_export(spark, root).count()
    assert result.lines.count() == m["clean"] and result.rejects.count() == m["rejected"]
    assert m["iso_dates"] + m["slash_dates"] + m["long_dates"] == m["rows_read"]


def export_rows(spark, rows):
    full = [(d, c, p, q, pr, co, o, "f.xlsx", i) for i, (d, c, p, q, pr, co, o) in enumerate(rows)]
    return spark.createDataFrame(full, EXPORT_ROWS)


def catalogue(spark, names):
    rows = [(i + 1, n, "Citrus", None, 1, "carton", 10, None, None, None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, PRODUCTS)


def test_collision_in_catalogue_aborts_before_writing(spark, scratch):
    products = catalogue(spark, ["Red Grapes", "Grapes, Red"])
    raw = export_rows(spark, [("2024-01-01", "1", "red grapes", "3", "1", "1", "7")])
    with pytest.raises(LoadCheckError):
        load_export(raw, products, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_conflicting_order_aborts_and_rejected_lines_never_conflict(spark, scratch):
    products = catalogue(spark, ["Lime"])
    good = [("2024-01-01", "1", "lime", "3", "1", "1", "7"), ("01/01/2024", "1", "LIME", "2", "1", "1", "7")]
    # Same day spelled two ways agrees; a rejected line with another customer never conflicts.
    rejected = [("2024-01-02", "9", "lime", None, "1", "1", "7")]
    raw = export_rows(spark, good + rejected)
    assert header_conflicts(ingest(raw, products).lines).count() == 0
    load_export(raw, products, f"{scratch}/ok")
    headers = spark.read.parquet(f"{scratch}/ok/orders").collect()
    assert [(h.order_id, h.customer_id, h.order_date, h.source, h.status) for h in headers] == [(7, 1, dt.date(2024, 1, 1), "accounting_import", "fulfilled")]
    bad = export_rows(spark, good + [("2024-01-05", "1", "lime", "1", "1", "1", "7")])
    conflicts = header_conflicts(ingest(bad, products).lines).collect()
    assert [(r.order_id, r.customers, r.dates) for r in conflicts] == [(7, 1, 2)]
    with pytest.raises(LoadCheckError):
        load_export(bad, products, f"{scratch}/bad")
    assert not os.path.exists(f"{scratch}/bad")


def test_order_with_every_line_rejected_has_no_header(spark):
    products = catalogue(spark, ["Lime"])
    raw = export_rows(spark, [("2024-01-01", "1", "lime", "3", "1", "1", "7"), ("n/a", "2", "lime", "3", "1", "1", "8")])
    assert [r.order_id for r in ingest(raw, products).headers.collect()] == [7]


def test_rerun_writes_the_same_tables(spark, scratch):
    root = data_dir("sf0.01")
    first = sorted(map(tuple, jobs.ingest_export(spark, root, f"{scratch}/a").collect()))
    again = sorted(map(tuple, jobs.ingest_export(spark, root, f"{scratch}/a").collect()))
    assert first == again
    lines = spark.read.parquet(f"{scratch}/a/order_lines")
    assert lines.agg(F.min("order_line_id"), F.max("order_line_id"), F.count_distinct("order_line_id")).first() == (1, lines.count(), lines.count())
    rejects = spark.read.option("header", True).csv(f"{scratch}/a/rejects")
    assert "reject_reason" in rejects.columns and rejects.count() == jobs.load_metrics(spark, root).first()["rejected"]
