"""Calendar, rate card and product-by-day dimension builders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, functions as F

from palletwise.schemas import CALENDAR_END, CALENDAR_START

# Daily pallet rate for a category missing from the rate card.
DEFAULT_PALLET_RATE = Decimal("3.50")


def days(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One `date` row per day from `start` to `end`, both included."""
    seq = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return spark.range(1).select(F.explode(seq).alias("date"))


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The date dimension: ISO week, ISO weekday (Monday = 1) and full English names."""
    d = F.col("date")
    dow = F.weekday(d) + 1
    return days(spark, start, end).select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        dow.cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (dow >= 6).alias("is_weekend"),
    )


def calendar_of(df: DataFrame) -> DataFrame:
    """Broadcast a calendar: its size is fixed by its start and end dates."""
    return F.broadcast(df)


def apply_rates(
    stock: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    default: Decimal = DEFAULT_PALLET_RATE,
) -> DataFrame:
    """Attach `category` and the daily pallet rate; categories match exactly, else `default`."""
    cats = products.select("product_id", "category")
    rate = rates.select("category", F.col("cost_per_pallet_day").alias("_rate"))
    return (
        stock.join(cats, "product_id", "left")
        .join(rate, "category", "left")
        .withColumn(
            "cost_per_pallet_day",
            F.coalesce(F.col("_rate"), F.lit(default).cast("decimal(12,2)")).cast("decimal(12,2)"),
        )
        .drop("_rate")
    )


def product_days(
    products: DataFrame,
    stock: DataFrame,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
) -> DataFrame:
    """Every product paired with every calendar day, `held` when stock was on hand.

    The grid is generated per product row (no join of two tables), then the
    distinct (product, day) pairs with pallets > 0 are joined on the full key.
    """
    seq = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    grid = products.select("product_id", F.explode(seq).alias("date"))
    held = (
        stock.filter(F.col("pallets_stored").isNotNull() & (F.col("pallets_stored") > 0))
        .select("product_id", F.col("count_date").alias("date"))
        .distinct()
        .withColumn("held", F.lit(True))
    )
    return grid.join(held, ["product_id", "date"], "left").select(
        "product_id", "date", F.coalesce(F.col("held"), F.lit(False)).alias("held")
    )


def orders_with_region(orders: DataFrame, customers: DataFrame, source: str) -> DataFrame:
    """Orders of one source with their customer's region; orders of unknown customers drop."""
    picked = orders.filter(F.col("source") == source)
    return picked.join(customers.select("customer_id", "region"), "customer_id").select(
        "order_id", "order_date", "customer_id", "region"
    )
