"""The evaluation measures agree with the queries that report the same figures."""

from decimal import Decimal


from palletwise import jobs
from palletwise.plans.star import Star
from tests.conftest import data_dir


def test_measures_agree_with_their_reports(spark):
    root = data_dir("sf0.01")
    gold = {r.measure: r.value for r in jobs.gold_answers(spark, root).collect()}
    totals = jobs.sales_totals(spark, root).first()
    kpis = jobs.delivery_kpis(spark, root).first()
    assert gold["total_margin"] == totals.margin and gold["total_cartons"] == totals.cartons
    assert gold["on_time_pct"] == kpis.on_time_pct and gold["excursions"] == kpis.breaches
    channels = {r.channel: r.products for r in jobs.distinct_products_by_channel(spark, root).collect()}
    assert gold["ecommerce_products"] == channels.get("Ecommerce", 0)
    wholesale = jobs.filtered_sales(spark, root).first().wholesale_revenue
    assert gold["wholesale_revenue"] == wholesale
    south = {r.region: r.mean_delay_hours for r in jobs.delivery_kpis_by_region(spark, root).collect()}["South"]
    assert gold["south_mean_delay"] == south
    storage = sum((r.storage_cost for r in jobs.margin_vs_storage(spark, root).collect()), Decimal(0))
    assert abs(gold["total_storage_cost"] - storage) <= Decimal("0.01") * 7
    mango = jobs.product_name_search(spark, root).select("product_name")
    sold = Star(spark, root).sales().select("product_name").distinct()
    assert gold["mango_products"] == sold.join(mango, "product_name").count()
    assert set(gold) == {"total_margin", "mango_products", "wholesale_revenue", "north_margin", "on_time_pct", "excursions",
                         "south_mean_delay", "total_storage_cost", "ecommerce_products", "total_cartons"}
