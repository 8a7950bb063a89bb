"""Publishing: all tables change together, and a refused refresh leaves the previous star readable."""

import pytest
from pyspark.sql import functions as F

from palletwise import jobs
from palletwise.plans.ingest import LoadCheckError
from palletwise.plans.publish import publish, published_versions, read_published
from palletwise.plans.star import Star
from tests.conftest import data_dir


def test_violations_publish_nothing(spark, scratch):
    star = Star(spark, data_dir("sf0.01"))
    target = f"{scratch}/target"
    with pytest.raises(LoadCheckError):
        publish(spark, jobs.star_tables(star), target)
    assert published_versions(spark, target).count() == 0
    report = {(r.check, r.detail): r.violations for r in jobs.publish_star(spark, data_dir("sf0.01"), target).collect()}
    assert len(report) == 18 and report[("fk", "orders.customer_id")] > 0 and report[("pk", "deliveries")] == 0
    with pytest.raises(LookupError):
        read_published(spark, target, "orders")


def test_clean_star_publishes_and_rerun_is_identical(spark, scratch):
    star = Star(spark, data_dir("sf0.01"))
    tables = jobs.star_tables(star)
    known = tables["customers"].select("customer_id")
    tables["orders"] = tables["orders"].join(known, "customer_id", "left_semi")
    orders = tables["orders"].select("order_id")
    tables["order_lines"] = tables["order_lines"].join(orders, "order_id", "left_semi").filter("unit_price IS NOT NULL AND unit_cost IS NOT NULL")
    tables["deliveries"] = tables["deliveries"].join(orders, "order_id", "left_semi")
    tables["products"] = tables["products"].join(tables["suppliers"].select("supplier_id"), "supplier_id", "left_semi")
    tables["storage_costs"] = tables["storage_costs"].join(tables["products"].select("product_id"), "product_id", "left_semi").join(
        tables["dates"].selectExpr("date AS cost_date"), "cost_date", "left_semi")
    target = f"{scratch}/target"
    report = publish(spark, tables, target)
    assert all(r.violations == 0 for r in report.collect())
    first = {n: sorted(map(tuple, read_published(spark, target, n).collect())) for n in ("orders", "storage_costs")}
    publish(spark, tables, target)
    again = {n: sorted(map(tuple, read_published(spark, target, n).collect())) for n in ("orders", "storage_costs")}
    assert first == again
    # A refused refresh and one that stopped half way leave the published star as it was.
    with pytest.raises(LoadCheckError):
        publish(spark, tables | {"customers": tables["customers"].limit(0)}, target)
    with pytest.raises(Exception):
        publish(spark, tables | {"dates": tables["dates"].select(F.raise_error(F.lit("stopped")).cast("date").alias("date"))}, target)
    assert published_versions(spark, target).count() == 2
    assert first["orders"] == sorted(map(tuple, read_published(spark, target, "orders").collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_loads_or_quarantines_every_row(spark, scratch, folder):
    root, target = data_dir(folder), f"{scratch}/target"
    report = jobs.refresh_warehouse(spark, root, target).collect()
    star = Star(spark, root)
    held = lambda name: spark.read.parquet(f"{target}/quarantine/*/{name}").count()
    loaded = lambda name: read_published(spark, target, name).count()
    assert loaded("order_lines") + held("order_lines") == star.lines.count()
    assert loaded("deliveries") + held("deliveries") == star.deliveries.count()
    assert loaded("products") + held("products") == star.products.count()
    assert sum(r.lines for r in report) == loaded("order_lines")
    assert sum(r.orders for r in report) == loaded("orders")
    assert sum(r.deliveries for r in report) == loaded("deliveries")
    again = jobs.refresh_warehouse(spark, root, target).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))
