"""Business aggregates over the metric views.

All of them are grouped aggregates with map-side partial aggregation, so a
hot channel, region or customer is pre-aggregated before any shuffle. Top-k
queries use Spark's take-ordered plan, or a salted two-stage window when the
k best are wanted per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from palletwise.functions.rounding import mean, pct

SUM_MONEY = "decimal(38,2)"


def _sum_money(col: str) -> Column:
    return F.sum(col).cast(SUM_MONEY)


def _zero_money() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def sales_totals(sales: DataFrame) -> DataFrame:
    """Line count, total revenue, margin and cartons."""
    return sales.agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_money("revenue").alias("revenue"),
        _sum_money("margin").alias("margin"),
        F.sum("qty_cartons").cast("bigint").alias("cartons"),
    )


def margin_by(sales: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Total margin per group, highest first, then by the group columns."""
    return sales.groupBy(*dims).agg(_sum_money("margin").alias("margin")).orderBy(F.col("margin").desc_nulls_last(), *dims)


def top_margin(sales: DataFrame, dims: Sequence[str], k: int = 10) -> DataFrame:
    """The k groups with the largest total margin; ties by the group columns."""
    return margin_by(sales, dims).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_by: Sequence[str],
    rank: str = "rank",
    salt_buckets: int = 32,
) -> DataFrame:
    """The k first rows per group under `order`, numbered 1..k in `rank`.

    Stage one keeps the k best per (group, salt) so a group holding most of
    the rows spreads over `salt_buckets` tasks; stage two ranks at most
    k * salt_buckets rows per group. `order` must be a total order.
    """
    salt = F.pmod(F.xxhash64(*salt_by), F.lit(salt_buckets))
    first = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn(rank, F.row_number().over(final)).filter(F.col(rank) <= k).drop("_salt", "_r")


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Per region, the k customers with the largest margin, ties by lower customer_id."""
    per = sales.groupBy("region", "customer_id").agg(_sum_money("margin").alias("margin"))
    order = [F.col("margin").desc_nulls_last(), F.col("customer_id").asc()]
    ranked = top_k_per_group(per, ["region"], order, k, salt_by=["customer_id"])
    return ranked.select("region", F.col("rank").cast("int"), "customer_id", "margin")


def margin_pct(sales: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Margin percentage as a ratio of sums over lines with both amounts known."""
    known = sales.filter(F.col("revenue").isNotNull() & F.col("margin").isNotNull())
    g = known.groupBy(*dims).agg(_sum_money("revenue").alias("revenue"), _sum_money("margin").alias("margin"))
    return g.withColumn("margin_pct", pct("margin", "revenue", dtype="decimal(6,1)"))


def filtered_sales(sales: DataFrame, channel: str = "Wholesale", region: str = "South") -> DataFrame:
    """Revenue of one channel and margin of one region, 0.00 when nothing matches."""
    return sales.agg(
        F.coalesce(F.sum(F.when(F.col("channel") == channel, F.col("revenue"))).cast(SUM_MONEY), _zero_money()).alias("wholesale_revenue"),
        F.coalesce(F.sum(F.when(F.col("region") == region, F.col("margin"))).cast(SUM_MONEY), _zero_money()).alias("south_margin"),
    )


def sales_by_period(sales: DataFrame, grain: Sequence[str] = ("year", "month")) -> DataFrame:
    """Lines, cartons, revenue and margin per calendar period."""
    return sales.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty_cartons").cast("bigint").alias("cartons"),
        _sum_money("revenue").alias("revenue"),
        _sum_money("margin").alias("margin"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Each order's value derived from its lines, since headers store no total."""
    value = F.sum(F.col("unit_price") * F.col("qty_cartons"))
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty_cartons").cast("bigint").alias("cartons"),
        F.coalesce(value.cast(SUM_MONEY), _zero_money()).alias("order_value"),
    )


def distinct_products(
    sales: DataFrame,
    dims: Sequence[str] = (),
    approximate: bool = False,
    rsd: float = 0.02,
    where: Column | None = None,
) -> DataFrame:
    """Distinct product names per group, exact or by HyperLogLog++ sketch.

    With no groups and a `where` filter the result is one row, holding 0
    when nothing matches.
    """
    name = F.col("product_name") if where is None else F.when(where, F.col("product_name"))
    count = F.approx_count_distinct(name, rsd) if approximate else F.count_distinct(name)
    if not dims:
        return sales.agg(count.cast("bigint").alias("products"))
    rows = sales if where is None else sales.filter(where)
    return rows.groupBy(*dims).agg(count.cast("bigint").alias("products"))


def product_names(sales: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Count and comma-separated, byte-ordered list of distinct product names.

    The set per group is bounded by the catalogue, not by the sales history.
    """
    names = F.array_sort(F.collect_set("product_name"))
    g = sales.groupBy(*dims).agg(names.alias("_names"))
    return g.select(*dims, F.size("_names").cast("bigint").alias("products"), F.array_join("_names", ", ").alias("names"))


def contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose `col` contains `text`, ignoring case on both sides."""
    return df.filter(F.lower(F.col(col)).contains(F.lower(F.lit(text))))


def catalogue(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products with their supplier, by product name then id."""
    df = products.join(suppliers.select("supplier_id", "supplier_name", "country"), "supplier_id")
    return df.select("product_id", "product_name", "category", "brand", "supplier_name", "country").orderBy("product_name", "product_id")


def delivery_kpis(perf: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Count, mean delay, on-time %, breaches and breach %.

    Undelivered rows leave the on-time denominator but stay in the breach one.
    """
    aggs = [
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("delay_hours").alias("_delay_sum"),
        F.count("delay_hours").alias("_delay_n"),
        F.count_if(F.col("on_time")).alias("_on_time"),
        F.count("on_time").alias("_on_time_n"),
        F.count_if(F.col("temp_excursion")).alias("breaches"),
    ]
    g = perf.groupBy(*dims).agg(*aggs) if dims else perf.agg(*aggs)
    return g.select(
        *dims,
        "deliveries",
        mean("_delay_sum", "_delay_n").alias("mean_delay_hours"),
        pct("_on_time", "_on_time_n").alias("on_time_pct"),
        "breaches",
        pct("breaches", "deliveries").alias("breach_pct"),
    )


def delivery_kpis_ranked(perf: DataFrame, dim: str = "region") -> DataFrame:
    """Delivery KPIs per group, worst breach rate first."""
    return delivery_kpis(perf, [dim]).orderBy(F.col("breach_pct").desc_nulls_last(), F.col(dim))


def grace_sweep(perf: DataFrame, hours: Sequence[int] = (0, 1, 2, 4)) -> DataFrame:
    """On-time % per grace window, from one conditional aggregate per window."""
    delivered = perf.filter(F.col("delivered_at").isNotNull() & F.col("planned_eta").isNotNull())
    counts = [
        F.count_if(F.col("delivered_at") <= F.col("planned_eta") + F.make_dt_interval(hours=F.lit(h))).alias(f"_g{h}")
        for h in hours
    ]
    g = delivered.agg(F.count(F.lit(1)).alias("_n"), *counts)
    rows = F.array(*[F.struct(F.lit(h).cast("int").alias("grace_hours"), pct(f"_g{h}", "_n").alias("on_time_pct")) for h in hours])
    return g.select(F.inline(rows))


def excursion_rates(perf: DataFrame, dims: Sequence[str] = ("region", "route")) -> DataFrame:
    """Temperature excursions and their rate per group."""
    g = perf.groupBy(*dims).agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("temp_excursion")).alias("excursions"))
    return g.withColumn("excursion_pct", pct("excursions", "deliveries"))


def route_delay_profile(perf: DataFrame) -> DataFrame:
    """Mean delay and on-time % per route and month of the order."""
    g = perf.groupBy("route", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("delay_hours").alias("_delay_sum"),
        F.count("delay_hours").alias("_delay_n"),
        F.count_if(F.col("on_time")).alias("_on_time"),
        F.count("on_time").alias("_on_time_n"),
    )
    return g.select(
        "route", "year", "month", "deliveries",
        mean("_delay_sum", "_delay_n").alias("mean_delay_hours"),
        pct("_on_time", "_on_time_n").alias("on_time_pct"),
    )


def delay_quantiles(perf: DataFrame, dims: Sequence[str] = ("region",), accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of delay per group (Greenwald-Khanna sketch)."""
    known = perf.filter(F.col("delay_hours").isNotNull())
    q = F.percentile_approx("delay_hours", [0.5, 0.95], accuracy)
    g = known.groupBy(*dims).agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
    return g.select(
        *dims, "deliveries",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50_delay_hours"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p95_delay_hours"),
    )


def storage_totals(storage: DataFrame, dims: Sequence[str] = ("category", "year", "month")) -> DataFrame:
    """Storage rows and cost per group; cost summed at scale 4, then rounded to cents."""
    g = storage.groupBy(*dims).agg(F.count(F.lit(1)).alias("rows"), F.sum("daily_cost").alias("_cost"))
    return g.select(*dims, "rows", F.round("_cost", 2).cast(SUM_MONEY).alias("storage_cost"))


def drill_across(sales: DataFrame, storage: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Margin beside storage cost per group, each fact aggregated before the join.

    Joining the facts row by row would multiply every sale by every storage
    row of its group; aggregating first keeps both totals whole.
    """
    m = sales.groupBy(*dims).agg(F.sum("margin").alias("_margin"))
    s = storage.groupBy(*dims).agg(F.sum("daily_cost").alias("_cost"))
    j = m.join(s, list(dims), "full")
    margin = F.coalesce(F.col("_margin").cast(SUM_MONEY), _zero_money())
    cost = F.coalesce(F.round("_cost", 2).cast(SUM_MONEY), _zero_money())
    return j.select(*dims, margin.alias("margin"), cost.alias("storage_cost")).withColumn(
        "net", (F.col("margin") - F.col("storage_cost")).cast(SUM_MONEY)
    )


def audit_failures(audit: DataFrame) -> DataFrame:
    """Questions, failures and failure % per model and UTC month of asking."""
    utc_day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("asked_at").cast("timestamp_ntz")))
    g = audit.groupBy("model", F.trunc(utc_day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("asked"), F.count_if(F.col("error").isNotNull()).alias("failed")
    )
    return g.withColumn("failure_pct", pct("failed", "asked"))


def gold_answers(sales: DataFrame, perf: DataFrame, storage: DataFrame) -> DataFrame:
    """The ten evaluation measures as (measure, value) rows, one aggregate per view."""
    money0 = _zero_money()
    s = sales.agg(
        F.coalesce(F.round(F.sum("margin"), 2), money0).alias("total_margin"),
        F.count_distinct(F.when(F.lower("product_name").contains("mango"), F.col("product_name"))).alias("mango_products"),
        F.coalesce(F.round(F.sum(F.when(F.col("channel") == "Wholesale", F.col("revenue"))), 2), money0).alias("wholesale_revenue"),
        F.coalesce(F.round(F.sum(F.when(F.col("region") == "North", F.col("margin"))), 2), money0).alias("north_margin"),
        F.count_distinct(F.when(F.col("channel") == "Ecommerce", F.col("product_name"))).alias("ecommerce_products"),
        F.coalesce(F.sum("qty_cartons"), F.lit(0)).alias("total_cartons"),
    )
    south = F.col("region") == "South"
    d = perf.agg(
        pct(F.count_if(F.col("on_time")), F.count("on_time")).alias("on_time_pct"),
        F.count_if(F.col("temp_excursion")).alias("excursions"),
        F.coalesce(mean(F.sum(F.when(south, F.col("delay_hours"))), F.count(F.when(south, F.col("delay_hours")))), F.lit(0)).alias("south_mean_delay"),
    )
    c = storage.agg(F.coalesce(F.round(F.sum("daily_cost"), 2), money0).alias("total_storage_cost"))

    def rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("decimal(38,4)").alias("value")) for n in names])
        return df.select(F.inline(arr))

    return (
        rows(s, ["total_margin", "mango_products", "wholesale_revenue", "north_margin", "ecommerce_products", "total_cartons"])
        .unionByName(rows(d, ["on_time_pct", "excursions", "south_mean_delay"]))
        .unionByName(rows(c, ["total_storage_cost"]))
    )


