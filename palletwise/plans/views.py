"""The three metric views and the audit browsing view.

Each view is an inner star join at the grain of one fact. The fact is written
first; dimension sides are left to Spark's size-based join selection, so a
small dimension is broadcast and a large one is shuffle-joined (with AQE
splitting a hot key). The calendar is bounded by its dates and always
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SALES_COLUMNS = [
    "order_line_id", "order_id", "order_date", "year", "quarter", "month", "month_name", "channel", "region",
    "city", "category", "product_name", "brand", "qty_cartons", "unit_price", "unit_cost", "revenue", "cost", "margin",
]
DELIVERY_COLUMNS = [
    "delivery_id", "order_id", "order_date", "region", "channel", "route", "dispatched_at", "planned_eta",
    "delivered_at", "delay_hours", "on_time", "temp_excursion",
]
STORAGE_COLUMNS = [
    "storage_cost_id", "cost_date", "year", "month", "month_name", "product_id", "product_name", "category",
    "pallets_stored", "cost_per_pallet_day", "daily_cost",
]
MICROS_PER_HOUR = 3_600_000_000


def line_money(price: str = "unit_price", cost: str = "unit_cost", qty: str = "qty_cartons") -> dict[str, F.Column]:
    """Revenue, cost and margin of a line, exact decimals, NULL when a price is NULL."""
    q = F.col(qty)
    return {
        "revenue": (F.col(price) * q).cast("decimal(23,2)"),
        "cost": (F.col(cost) * q).cast("decimal(23,2)"),
        "margin": ((F.col(price) - F.col(cost)) * q).cast("decimal(23,2)"),
    }


def sales_margin(
    lines: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Each order line with its order, customer, product and calendar attributes."""
    facts = lines.drop("customer_id", "order_date").join(headers.select("order_id", "customer_id", "order_date"), "order_id")
    return sales_of_lines(facts, customers, products, calendar, extra)


def sales_of_lines(lines: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The sales view of `lines` that carry their order's customer and date.

    `lines` may lack `order_line_id` (aggregates that never read it skip the
    numbering); the column is then left out of the result. `extra` names
    joined columns to keep beyond the view's own, such as customer_id.
    """
    keep = [c for c in ("order_line_id", "order_id", "customer_id", "order_date", "product_id", "qty_cartons", "unit_price", "unit_cost") if c in lines.columns]
    df = (
        lines.select(*keep)
        .join(customers.select("customer_id", "channel", "region", "city"), "customer_id")
        .join(products.select("product_id", "category", "product_name", "brand"), "product_id")
        .join(F.broadcast(calendar.select(F.col("date").alias("order_date"), "year", "quarter", "month", "month_name")), "order_date")
    )
    money = line_money()
    cols = [money[c].alias(c) if c in money else F.col(c) for c in SALES_COLUMNS if c in money or c in df.columns]
    return df.select(*cols, *extra)


def delay_hours(delivered: str = "delivered_at", eta: str = "planned_eta") -> F.Column:
    """Signed hours late, rounded half away from zero to two places per row."""
    micros = (F.unix_micros(F.col(delivered)) - F.unix_micros(F.col(eta))).cast("decimal(20,0)")
    return F.round(micros / F.lit(MICROS_PER_HOUR).cast("decimal(10,0)"), 2).cast("decimal(12,2)")


def on_time(grace_hours: int = 2, delivered: str = "delivered_at", eta: str = "planned_eta") -> F.Column:
    """Delivered no later than ETA plus the grace window, on unrounded timestamps."""
    return F.col(delivered) <= F.col(eta) + F.make_dt_interval(hours=F.lit(grace_hours))


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with exact repeated rows collapsed (map-side, before the shuffle)."""
    return deliveries.distinct()


def delivery_performance(
    deliveries: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    grace_hours: int = 2,
) -> DataFrame:
    """Each shipment with its order's date, the customer's region and channel, delay and on-time flag."""
    df = (
        distinct_deliveries(deliveries)
        .join(headers.select("order_id", "customer_id", "order_date"), "order_id")
        .join(customers.select("customer_id", "region", "channel"), "customer_id")
    )
    return df.select(
        "delivery_id", "order_id", "order_date", "region", "channel", "route", "dispatched_at", "planned_eta",
        "delivered_at", delay_hours().alias("delay_hours"), on_time(grace_hours).alias("on_time"), "temp_excursion",
    )


def storage_cost(storage_costs: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each storage-cost row with its product, category and calendar month."""
    cal = F.broadcast(calendar.select(F.col("date").alias("cost_date"), "year", "month", "month_name"))
    df = storage_costs.join(products.select("product_id", "product_name", "category"), "product_id").join(cal, "cost_date")
    return df.select(*[c for c in STORAGE_COLUMNS if c in df.columns])


def query_audit_view(audit: DataFrame, zone: str = "Asia/Kuala_Lumpur") -> DataFrame:
    """The audit log in local wall-clock time, with an 80-character SQL preview.

    `failed` means an error was raised, not that the answer was wrong.
    """
    # The instant as session-zone wall clock, moved to UTC, then to the display zone.
    utc_wall = F.convert_timezone(None, F.lit("UTC"), F.col("asked_at").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return audit.select(
        "id",
        local.alias("asked_local"),
        "model",
        "question",
        F.left(F.col("generated_sql"), F.lit(80)).alias("sql_preview"),
        F.col("error").isNotNull().alias("failed"),
    )
