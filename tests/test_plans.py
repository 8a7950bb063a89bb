"""Physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from palletwise import jobs
from palletwise.operators import aggregates as agg
from palletwise.plans.ingest import with_headers
from palletwise.plans.star import Star
from palletwise.plans.views import sales_of_lines
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_sales_queries_stay_in_the_jvm_and_prune_the_export(spark):
    root = data_dir("sf0.01")
    for name in ("sales_totals", "flagship_top_margin", "margin_by_channel", "delivery_kpis"):
        text = plan(getattr(jobs, name)(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
        schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
        export_reads = [s for s in schemas if "qty_cartons" in s]
        assert export_reads and all("source_file" not in s and "sheet_row" not in s for s in export_reads), name


def test_calendar_is_broadcast_and_top_k_is_take_ordered(spark):
    text = plan(jobs.top_channel_category_margin(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in text
    assert "BroadcastExchange" in text and "Generate" in text


def test_filters_reach_the_parquet_scan(spark):
    star = Star(spark, data_dir("sf0.01"))
    text = plan(star.storage().filter(F.col("cost_date") >= F.lit("2025-01-01").cast("date")))
    assert re.search(r"PushedFilters: \[[^\]]*count_date", text)
    text = plan(star.table("deliveries").filter(F.col("order_id") == 5))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(order_id,5\)", text)


def test_aggregates_are_partial_before_the_shuffle(spark):
    text = plan(jobs.margin_by_channel(spark, data_dir("sf0.01")))
    assert "partial_sum" in text


def test_sales_reports_clean_the_export_once(spark):
    for name in ("sales_totals", "margin_by_channel", "top_customers_by_margin", "sales_by_month"):
        text = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
        assert len(re.findall(r"Location: [^\n]*export_rows", text)) == 1, name


def test_sales_fail_when_lines_of_an_order_disagree(spark):
    star = Star(spark, data_dir("sf0.001"))
    # Made-up lines: the same order for two customers.
    line = star.lines.filter("customer_id IS NOT NULL").limit(1)
    lines = with_headers(line.unionByName(line.withColumn("customer_id", F.col("customer_id") + 1)))
    with pytest.raises(Exception, match="disagree on customer or date"):
        agg.sales_totals(sales_of_lines(lines, star.customers, star.products, star.calendar)).collect()
