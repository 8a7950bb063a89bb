"""Metric views on edge rows built here (money, delays, storage cost, local time)."""

import datetime as dt
from decimal import Decimal

from palletwise.operators.dimensions import calendar
from palletwise.plans.views import delivery_performance, query_audit_view, sales_margin, storage_cost


def test_calendar_attributes(spark):
    cal = calendar(spark)
    assert cal.count() == 731
    d = cal.filter("date = DATE'2024-03-15'").first()
    assert (d.quarter, d.month_name, d.week, d.day_of_week, d.day_name, d.is_weekend) == (1, "March", 11, 5, "Friday", False)
    assert cal.filter("date = DATE'2024-12-30'").first().week == 1


def test_line_money(spark):
    lines = spark.createDataFrame([(1, 1, 1, 7, Decimal("12.50"), Decimal("9.25")), (2, 1, 1, 10, Decimal("63.76"), Decimal("40.00")), (3, 1, 1, 5, None, Decimal("1.00"))],
                                  "order_line_id long, order_id long, product_id long, qty_cartons int, unit_price decimal(12,2), unit_cost decimal(12,2)")
    headers = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1))], "order_id long, customer_id long, order_date date")
    customers = spark.createDataFrame([(1, "c", "Wholesale", "South", None)], "customer_id long, customer_name string, channel string, region string, city string")
    products = spark.createDataFrame([(1, "Lime", "Citrus", None)], "product_id long, product_name string, category string, brand string")
    got = {r.order_line_id: (r.revenue, r.cost, r.margin) for r in sales_margin(lines, headers, customers, products, calendar(spark)).collect()}
    assert got[1][2] == Decimal("22.75")
    assert got[2] == (Decimal("637.60"), Decimal("400.00"), Decimal("237.60"))
    assert got[3] == (None, Decimal("5.00"), None)


def test_delay_and_on_time_edges(spark):
    eta = dt.datetime(2024, 1, 1, 1, 0, 0)
    rows = [
        (1, 1, "r", None, eta, dt.datetime(2024, 1, 1, 4, 30), False),  # 3.5 hours late
        (2, 1, "r", None, eta, dt.datetime(2024, 1, 1, 3, 0, 0), False),  # exactly two hours late
        (3, 1, "r", None, eta, dt.datetime(2024, 1, 1, 3, 0, 1), False),  # one second more
        (4, 1, "r", None, eta, None, True),  # not yet delivered
        (5, 1, "r", None, eta, dt.datetime(2024, 1, 1, 0, 30), False),  # early
        (5, 1, "r", None, eta, dt.datetime(2024, 1, 1, 0, 30), False),  # exact repeat
    ]
    deliveries = spark.createDataFrame(rows, "delivery_id long, order_id long, route string, dispatched_at timestamp, planned_eta timestamp, delivered_at timestamp, temp_excursion boolean")
    headers = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1))], "order_id long, customer_id long, order_date date")
    customers = spark.createDataFrame([(1, "c", "Wholesale", "South", None)], "customer_id long, customer_name string, channel string, region string, city string")
    got = {r.delivery_id: (r.delay_hours, r.on_time) for r in delivery_performance(deliveries, headers, customers).collect()}
    assert got == {1: (Decimal("3.50"), False), 2: (Decimal("2.00"), True), 3: (Decimal("2.00"), False), 4: (None, None), 5: (Decimal("-0.50"), True)}


def test_storage_daily_cost_keeps_scale_four(spark):
    facts = spark.createDataFrame([(1, dt.date(2024, 5, 1), 1, Decimal("12.00"), Decimal("5.80"), Decimal("69.6000"))],
                                  "storage_cost_id long, cost_date date, product_id long, pallets_stored decimal(10,2), cost_per_pallet_day decimal(12,2), daily_cost decimal(23,4)")
    products = spark.createDataFrame([(1, "Blueberry", "Berries")], "product_id long, product_name string, category string")
    r = storage_cost(facts, products, calendar(spark)).first()
    assert (r.daily_cost, r.month_name, r.year, r.month) == (Decimal("69.6000"), "May", 2024, 5)


def test_audit_view_local_time(spark):
    audit = spark.createDataFrame([(1, dt.datetime(2024, 7, 1, 17, 12), "q", "x" * 100, None, "m", None), (2, dt.datetime(2024, 7, 1, 1, 0), "q", None, "boom", None, None)],
                                  "id long, asked_at timestamp, question string, generated_sql string, error string, model string, details string")
    rows = {r.id: r for r in query_audit_view(audit).collect()}
    assert rows[1].asked_local == dt.datetime(2024, 7, 2, 1, 12)
    assert len(rows[1].sql_preview) == 80 and rows[2].sql_preview is None
    assert (rows[1].failed, rows[2].failed) == (False, True)
