"""A full warehouse load that quarantines what the star's constraints would refuse.

Products need their supplier; order lines need both prices, a known customer, a
loaded product and a date in the calendar; orders need a loaded line, deliveries
a loaded order, and storage costs a loaded product and a date in the calendar.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from palletwise.operators.aggregates import delivery_kpis
from palletwise.plans.ingest import number_lines, order_headers
from palletwise.plans.star import Star
from palletwise.plans.views import delivery_performance, line_money
from palletwise.session import materialize

MONTH = ["year", "month"]


def _known(df: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """`df` with `flag`, true where `parent` holds its key."""
    return df.join(parent.select(key).distinct().withColumn(flag, F.lit(True)), key, "left")


def _split(df: DataFrame, reasons: dict[str, F.Column], name: str, quarantine: str) -> DataFrame:
    """Write the rows with any of `reasons` under `quarantine`, and return the others.

    The judged rows are written once, so both parts come from the same rows.
    """
    reason = F.concat_ws("|", *[F.when(test, F.lit(text)) for text, test in reasons.items()])
    flags = [c for c in df.columns if c.startswith("_")]
    judged = materialize(df.withColumn("reason", reason).drop(*flags), f"judged_{name}")
    judged.filter("reason != ''").write.parquet(f"{quarantine}/{name}")
    return judged.filter("reason = ''").drop("reason")


def loadable_tables(star: Star, quarantine: str) -> dict[str, DataFrame]:
    """The star's tables without the rows its constraints would refuse, which go to `quarantine`."""
    absent = lambda flag: F.col(flag).isNull()
    outside = lambda day: F.col(day).isNull() | ~F.col(day).between(F.lit(star.start).cast("date"), F.lit(star.end).cast("date"))
    suppliers = star.table("suppliers")
    star.loaded.rejects.write.parquet(f"{quarantine}/export_rows")
    products = _split(_known(star.products, suppliers, "supplier_id", "_s"), {"unknown supplier": absent("_s")}, "products", quarantine)
    lines = _split(
        _known(_known(star.lines, star.customers, "customer_id", "_c"), products, "product_id", "_p"),
        {
            "no price": F.col("unit_price").isNull(),
            "no cost": F.col("unit_cost").isNull(),
            "unknown customer": absent("_c"),
            "product not loaded": absent("_p"),
            "date outside the calendar": outside("order_date"),
        },
        "order_lines", quarantine,
    )
    orders = order_headers(lines)
    deliveries = _split(_known(star.deliveries, orders, "order_id", "_o"), {"order not loaded": absent("_o")}, "deliveries", quarantine)
    storage = _split(
        _known(star.storage_costs, products, "product_id", "_p"),
        {"product not loaded": absent("_p"), "date outside the calendar": outside("cost_date")},
        "storage_costs", quarantine,
    )
    return {
        "orders": orders,
        "order_lines": number_lines(lines).select("order_line_id", "order_id", "product_id", "qty_cartons", "unit_price", "unit_cost"),
        "deliveries": deliveries,
        "storage_costs": storage,
        "customers": star.customers,
        "products": products.select(*star.products.columns),
        "suppliers": suppliers,
        "dates": star.calendar,
    }


def monthly_business(table: Callable[[str], DataFrame]) -> DataFrame:
    """Orders, sales, delivery KPIs and storage cost per month in which anything loaded; `table` reads one by name."""
    month_of = lambda day: [F.year(day).alias("year"), F.month(day).alias("month")]
    orders = table("orders")
    money = line_money()
    # Lines are summed per order first, so that an order counts once.
    per_order = table("order_lines").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(money["revenue"]).alias("revenue"), F.sum(money["margin"]).alias("margin")
    )
    sales = orders.join(per_order, "order_id").groupBy(*month_of("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin")
    )
    shipped = delivery_performance(table("deliveries"), orders, table("customers")).select("*", *month_of("order_date"))
    kpis = delivery_kpis(shipped, MONTH).select(*MONTH, "deliveries", "on_time_pct", "breach_pct")
    storage = table("storage_costs").groupBy(*month_of("cost_date")).agg(F.round(F.sum("daily_cost"), 2).alias("storage_cost"))
    whole = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    cents = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    return sales.join(kpis, MONTH, "full").join(storage, MONTH, "full").select(
        *MONTH, whole("orders"), whole("lines"), cents("revenue"), cents("margin"),
        whole("deliveries"), "on_time_pct", "breach_pct", cents("storage_cost"),
    )
