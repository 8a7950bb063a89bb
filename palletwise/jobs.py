"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every function here reads the tables under `root` (named as in
`palletwise.schemas.RAW_TABLES`), runs one business query or load, and returns
its result as a DataFrame. Jobs that write take an output folder; by default
they write to a fresh folder under the cluster's shared checkpoint (or
warehouse) directory and return what they read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from palletwise.functions.cleaning import canonical_key, clean_money, clean_quantity, date_style, parse_date
from palletwise.functions.screening import sql_verdict
from palletwise.operators import aggregates as agg
from palletwise.operators import quality
from palletwise.operators.cluster_search import nearest_by_clusters
from palletwise.operators.dimensions import apply_rates, orders_with_region as region_orders, product_days
from palletwise.operators.keys import max_key
from palletwise.operators.querylog import (
    answer_rows,
    append_audit,
    audit_records,
    enum_domains as domains,
    needs_key,
    query_views,
    recent,
    run_statements,
    scores,
    statement_results,
    ungrounded,
    unnumbered,
    with_true_answers,
)
from palletwise.operators.storage import merge_counts
from palletwise.operators.vectors import HashingEncoder, approx_nearest, embed, embed_new, keyed_update, nearest, product_sentence
from palletwise.plans.ingest import (
    LINE_COLUMNS,
    header_conflicts as _header_conflicts,
    key_collisions,
    load_export,
    match_products as match,
    number_lines,
)
from palletwise.plans.publish import publish, read_published
from palletwise.plans.refresh import loadable_tables, monthly_business
from palletwise.plans.star import Star
from palletwise.plans.views import line_money, query_audit_view as audit_view
from palletwise.schemas import ORDER_LINES, ORDERS, PRODUCTS, QUERY_AUDIT, RAW_TABLES, STORAGE_COSTS
from palletwise.session import materialize, workspace
from palletwise.sources.claims import claim_range
from palletwise.sources.sinks import overwrite, write_rejects
from palletwise.sources.tables import stream_path
from palletwise.streaming.deliveries import ROUTE_MONTH, delivery_kpis_table, start_delivery_kpis, stream_orders
from palletwise.streaming.export import ingested_lines, start_export_ingest
from palletwise.streaming.sales_mart import sales_mart, start_sales_mart
from palletwise.streaming.storage import start_storage_costs, storage_costs_table

FLAGSHIP_K = 10


# --- Cleaning ----------------------------------------------------------------


def date_style_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each export date string with its style and its date under that style's format."""
    raw = Star(spark, root).export
    style = date_style("order_date")
    return raw.select("source_file", "sheet_row", "order_date", style.alias("date_style"), parse_date("order_date", style).alias("parsed_date"))


def canonical_product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue product with its canonical match key."""
    p = Star(spark, root).products
    return p.select("product_id", "product_name", canonical_key("product_name").alias("canon"))


def canonical_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Canonical keys shared by two or more catalogue products (empty when matching is unambiguous)."""
    return key_collisions(Star(spark, root).products)


def match_products(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct product spelling in the export, its canonical key and catalogue product."""
    star = Star(spark, root)
    spellings = star.export.filter(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("rows"))
    return match(spellings, star.products).select("product", "canon", "product_id", "rows")


def money_clean(spark: SparkSession, root: str) -> DataFrame:
    """Export price and cost texts beside their decimal values."""
    raw = Star(spark, root).export
    return raw.select(
        "source_file", "sheet_row",
        F.col("unit_price").alias("unit_price_raw"), clean_money("unit_price").alias("unit_price"),
        F.col("unit_cost").alias("unit_cost_raw"), clean_money("unit_cost").alias("unit_cost"),
    )


def quantity_coerce(spark: SparkSession, root: str) -> DataFrame:
    """Export quantity texts beside whole cartons."""
    raw = Star(spark, root).export
    return raw.select("source_file", "sheet_row", F.col("qty_cartons").alias("qty_raw"), clean_quantity("qty_cartons").alias("qty_cartons"))


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header per order with a clean line; the query fails if its lines disagree."""
    return Star(spark, root).headers


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of an export load."""
    return Star(spark, root).loaded.metrics


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Clean order lines numbered from one, independent of partitioning."""
    lines = Star(spark, root).numbered_lines
    return lines.select("order_line_id", "order_id", "product_id", "qty_cartons", "unit_price", "unit_cost")


def header_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose clean lines disagree on customer or order date."""
    return _header_conflicts(Star(spark, root).lines)


def export_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Workbook rows loaded more than once."""
    return quality.export_repeats(Star(spark, root).export)


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per full reject reason, most frequent first."""
    return quality.reason_counts(Star(spark, root).loaded.rejects)


# --- Sales ---------------------------------------------------------------------


def flagship_top_margin(spark: SparkSession, root: str) -> DataFrame:
    """From the raw export to the ten channel and category pairs earning the most margin."""
    star = Star(spark, root)
    lines = star.lines.select("customer_id", "product_id", "order_date", line_money()["margin"].alias("margin"))
    df = (
        lines.join(star.customers.select("customer_id", "channel"), "customer_id")
        .join(star.products.select("product_id", "category"), "product_id")
        .join(F.broadcast(star.calendar.select(F.col("date").alias("order_date"))), "order_date")
    )
    return agg.top_margin(df, ["channel", "category"], FLAGSHIP_K)


def sales_margin(spark: SparkSession, root: str) -> DataFrame:
    """The sales view: each numbered clean line with order, customer, product and calendar attributes."""
    return Star(spark, root).sales(numbered=True)


def top_channel_category_margin(spark: SparkSession, root: str) -> DataFrame:
    """The ten channel and category pairs with the highest total margin."""
    return agg.top_margin(Star(spark, root).sales(), ["channel", "category"], 10)


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Line count, revenue, margin and cartons over the sales view."""
    return agg.sales_totals(Star(spark, root).sales())


def margin_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Total margin per channel, highest first."""
    return agg.margin_by(Star(spark, root).sales(), ["channel"])


def margin_pct_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Margin percentage per category as a ratio of sums."""
    return agg.margin_pct(Star(spark, root).sales(), ["category"])


def filtered_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the Wholesale channel and margin of the South region."""
    return agg.filtered_sales(Star(spark, root).sales(), channel="Wholesale", region="South")


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Lines, cartons, revenue and margin per calendar month."""
    return agg.sales_by_period(Star(spark, root).sales(), ["year", "month"])


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order's value derived from its clean lines."""
    return agg.order_totals(Star(spark, root).lines)


def distinct_products_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct products sold per channel."""
    return agg.distinct_products(Star(spark, root).sales(), ["channel"])


def approx_distinct_products_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct products per channel by HyperLogLog++ sketch, for very large histories."""
    return agg.distinct_products(Star(spark, root).sales(), ["channel"], approximate=True, rsd=0.02)


def product_name_list(spark: SparkSession, root: str) -> DataFrame:
    """Count and sorted list of distinct products sold per category."""
    return agg.product_names(Star(spark, root).sales(), ["category"])


def top_customers_by_margin(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the most margin in each region."""
    return agg.top_customers(Star(spark, root).sales_with_customer(), 10)


def margin_sanity(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and mean line margin, and lines lacking money."""
    return quality.margin_profile(Star(spark, root).lines)


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last order day, days with orders, and days between without one."""
    return quality.coverage(Star(spark, root).lines, "order_date")


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in each required column of the clean order lines."""
    return quality.null_counts(Star(spark, root).lines, LINE_COLUMNS)


def provenance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Order headers per source system."""
    return quality.by_source(Star(spark, root).headers)


def orders_with_region(spark: SparkSession, root: str, source: str = "accounting_import") -> DataFrame:
    """Orders of one source with the region of their customer."""
    star = Star(spark, root)
    return region_orders(star.headers, star.customers, source)


# --- Catalogue -------------------------------------------------------------------


def product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Products with their supplier, sorted by product name."""
    star = Star(spark, root)
    return agg.catalogue(star.products, star.table("suppliers"))


def product_name_search(spark: SparkSession, root: str, text: str = "mango") -> DataFrame:
    """Products whose name contains `text`, ignoring case."""
    p = Star(spark, root).products
    return agg.contains(p, "product_name", text).select("product_id", "product_name", "category")


def product_text(spark: SparkSession, root: str) -> DataFrame:
    """The sentence embedded for each product."""

    p = Star(spark, root).products
    return p.select("product_id", product_sentence().alias("product_text"))


# --- Deliveries --------------------------------------------------------------------


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """The delivery view: each shipment with region, channel, delay and on-time flag."""
    return Star(spark, root).performance


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Overall delivery KPIs."""
    return agg.delivery_kpis(Star(spark, root).performance)


def delivery_kpis_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Delivery KPIs per region, worst breach rate first."""
    return agg.delivery_kpis_ranked(Star(spark, root).performance, "region")


def on_time_by_grace(spark: SparkSession, root: str) -> DataFrame:
    """On-time percentage for grace windows of 0, 1, 2 and 4 hours."""
    return agg.grace_sweep(Star(spark, root).performance, (0, 1, 2, 4))


def excursion_rate_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Temperature excursions and rate per region and route."""
    return agg.excursion_rates(Star(spark, root).performance, ["region", "route"])


def route_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay and on-time percentage per route and month."""
    return agg.route_delay_profile(Star(spark, root).performance)


def approx_delay_quantiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of delay per region."""
    return agg.delay_quantiles(Star(spark, root).performance, ["region"])


def empty_orders(spark: SparkSession, root: str) -> DataFrame:
    """Shipped orders with no loadable line."""
    star = Star(spark, root)
    return quality.childless(star.table("deliveries"), star.lines, "order_id")


# --- Storage ---------------------------------------------------------------------------


def storage_rate_card(spark: SparkSession, root: str) -> DataFrame:
    """Each stock count with its product's category and daily pallet rate."""
    star = Star(spark, root)
    rated = apply_rates(star.table("stock_counts"), star.products, star.table("storage_rates"))
    return rated.select("count_id", "product_id", "category", "cost_per_pallet_day")


def product_day_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every product paired with every calendar day, flagged when stock was on hand."""
    star = Star(spark, root)
    return product_days(star.products, star.table("stock_counts"), star.start, star.end)


def storage_cost(spark: SparkSession, root: str) -> DataFrame:
    """The storage view: each keyed storage-cost row with product and calendar month."""
    return Star(spark, root).storage(keyed=True)


def storage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Storage rows and cost per category and month."""
    return agg.storage_totals(Star(spark, root).storage(), ["category", "year", "month"])


def margin_vs_storage(spark: SparkSession, root: str) -> DataFrame:
    """Margin beside storage cost per category, each fact aggregated first."""
    star = Star(spark, root)
    return agg.drill_across(star.sales(), star.storage(), ["category"])


def monthly_margin_vs_storage(spark: SparkSession, root: str) -> DataFrame:
    """Margin beside storage cost per category and month, each fact aggregated first."""
    star = Star(spark, root)
    return agg.drill_across(star.sales(), star.storage(), ["category", "year", "month"])


# --- Checks ------------------------------------------------------------------------------


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw table."""

    star = Star(spark, root)
    return quality.table_counts({name: star.table(name) for name in RAW_TABLES})


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orphans for the eight foreign keys of the star."""
    star = Star(spark, root, snapshot=True)
    stock = star.table("stock_counts")
    return quality.orphan_counts({
        "orders.customer_id": (star.headers, "customer_id", star.customers, "customer_id"),
        "orders.order_date": (star.headers, "order_date", star.calendar, "date"),
        "order_lines.order_id": (star.lines, "order_id", star.headers, "order_id"),
        "order_lines.product_id": (star.lines, "product_id", star.products, "product_id"),
        "products.supplier_id": (star.products, "supplier_id", star.table("suppliers"), "supplier_id"),
        "deliveries.order_id": (star.table("deliveries"), "order_id", star.headers, "order_id"),
        "stock_counts.product_id": (stock, "product_id", star.products, "product_id"),
        "stock_counts.count_date": (stock, "count_date", star.calendar, "date"),
    })


def view_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and totals of each metric view against its fact."""
    star = Star(spark, root, snapshot=True)
    sales = quality.reconcile("sales_margin", star.lines, star.sales(), lambda df: F.sum("qty_cartons"))
    perf = quality.reconcile("delivery_performance", star.deliveries, star.performance, lambda df: F.count_if(F.col("temp_excursion")))
    storage = quality.reconcile("storage_cost", star.priced_storage, star.storage(), lambda df: F.sum("pallets_stored"))
    return sales.unionByName(perf).unionByName(storage)


def embedding_coverage(spark: SparkSession, root: str, width: int = 384) -> DataFrame:
    """Rows, rows with a vector and wrong-width vectors per vector column."""
    star = Star(spark, root)
    return quality.vector_profile(star.products, "embedding", width, "products").unionByName(
        quality.vector_profile(star.table("search_requests"), "embedding", width, "search_requests")
    )


def gold_answers(spark: SparkSession, root: str) -> DataFrame:
    """The ten evaluation measures as (measure, value) rows."""
    star = Star(spark, root, snapshot=True)
    return agg.gold_answers(star.sales(), star.performance, star.storage())


# --- Query log --------------------------------------------------------------------------


def query_audit_view(spark: SparkSession, root: str, zone: str = "Asia/Kuala_Lumpur") -> DataFrame:
    """The audit log in local time with an SQL preview and a failed flag."""

    return audit_view(Star(spark, root).table("query_audit"), zone)


def recent_audit(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest audit entries with parsed JSON details."""

    return recent(Star(spark, root).table("query_audit"), k)


def audit_failures_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Questions, failures and failure rate per model and month."""
    return agg.audit_failures(Star(spark, root).table("query_audit"))


def sql_screen(spark: SparkSession, root: str) -> DataFrame:
    """Read-only verdict for every generated statement of the evaluation runs and the log."""

    star = Star(spark, root)
    runs = star.table("eval_runs").select(F.lit("eval_runs").alias("source"), F.col("run_id").alias("id"), "generated_sql")
    log = star.table("query_audit").select(F.lit("query_audit").alias("source"), "id", "generated_sql")
    stmts = runs.unionByName(log).filter(F.col("generated_sql").isNotNull())
    return stmts.select("source", "id", sql_verdict("generated_sql").alias("verdict"))


def score_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Pass rates of recorded evaluation runs per question and overall."""

    return scores(Star(spark, root).table("eval_runs"))


def grounding_check(spark: SparkSession, root: str) -> DataFrame:
    """Figures in narrated answers found in none of their result cells."""

    return ungrounded(Star(spark, root).table("narrations"))


def enum_domains(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """Sorted distinct values of the view columns a question may filter on."""

    star = Star(spark, root, snapshot=True)
    frames = {"sales_margin": star.sales(), "delivery_performance": star.performance}
    return domains(frames, {"sales_margin": ["category", "channel"], "delivery_performance": ["region"]}, limit)


VIEW_KEYS = ("order_line_id", "storage_cost_id")


def metric_views(star: Star, numbered: bool = True) -> dict[str, DataFrame]:
    """The three views a caller's SQL may read, also under their v_-prefixed warehouse names.

    Numbering rows costs a sort of the whole fact. Without `numbered` the surrogate keys are columns that fail when read.
    """
    views = {"sales_margin": star.sales(numbered), "delivery_performance": star.performance, "storage_cost": star.storage(numbered)}
    if not numbered:
        for name, key in zip(("sales_margin", "storage_cost"), VIEW_KEYS):
            views[name] = views[name].select(unnumbered(key), "*")
    return {**views, **{f"v_{name}": df for name, df in views.items()}}


EXAMPLE_QUESTION_SQL = (
    "SELECT channel, category, SUM(margin) AS margin FROM sales_margin "
    "GROUP BY channel, category ORDER BY margin DESC, channel, category"
)


def view_query(spark: SparkSession, root: str, sql: str = EXAMPLE_QUESTION_SQL) -> DataFrame:
    """Run a caller's screened SELECT over the three metric views, numbering their rows only if it asks for the keys."""

    star = Star(spark, root)
    answer = query_views(spark, metric_views(star, numbered=False), sql)
    return query_views(spark, metric_views(star), sql) if needs_key(answer, VIEW_KEYS) else answer


def _answered(star: Star, runs: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Run the statements of `runs` over one written snapshot of the views: (views, outcomes, result rows)."""
    views = {name: materialize(df, f"views/{name}") for name, df in metric_views(star).items() if not name.startswith("v_")}
    out = workspace(star.spark, "answers")
    outcome = run_statements(star.spark, {**views, **{f"v_{name}": df for name, df in views.items()}}, runs, out)
    # The outcome is read several times, and reading it again must not run the statements' screen anew.
    return views, materialize(outcome, "outcomes"), answer_rows(star.spark, out)


def answer_questions_results(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Result rows and verdict of every distinct statement of the evaluation runs.

    Each statement is audited once, under its first run, in the log at
    `log_path` (a fresh shared folder by default).
    """
    star = Star(spark, root, snapshot=True)
    runs = star.table("eval_runs")
    _, outcome, rows = _answered(star, runs)
    first = runs.filter(F.col("generated_sql").isNotNull()).groupBy("generated_sql").agg(
        F.min_by(F.struct("run_id", "ran_at", "question", "model"), "run_id").alias("run")
    )
    asked = first.select("run.*", "generated_sql").join(outcome.select(F.col("sql").alias("generated_sql"), "columns", "error"), "generated_sql")
    _append(spark, asked, star.table("query_audit"), log_path)
    return statement_results(outcome, rows)


def run_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Run the recorded evaluation statements anew and score them against the true measures, per model and question."""
    star = Star(spark, root, snapshot=True)
    runs = star.table("eval_runs")
    views, outcome, rows = _answered(star, runs)
    gold = agg.gold_answers(views["sales_margin"], views["delivery_performance"], views["storage_cost"])
    first = rows.filter("row_no = 1").select("number", F.col("cells")[0].alias("got"))
    answers = outcome.join(first, "number", "left").select(F.col("sql").alias("generated_sql"), "got", "error")
    asked = runs.select("model", "question", "expected", "generated_sql").join(answers, "generated_sql", "left")
    return scores(with_true_answers(asked, gold), by=["model"])


def answer_questions(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Screen the evaluation runs' statements, run the accepted ones and audit every attempt.

    The views are written once, and every accepted statement runs over that
    snapshot. Returns the audit rows appended for this batch, one per
    evaluation run; the log is written under `log_path` (a fresh shared
    folder by default).
    """

    star = Star(spark, root, snapshot=True)
    runs = star.table("eval_runs")
    _, outcome, _ = _answered(star, runs)
    asked = runs.select("run_id", "ran_at", "question", "model", "generated_sql").join(
        outcome.select(F.col("sql").alias("generated_sql"), "columns", F.col("error").alias("error")), "generated_sql", "left"
    )
    asked = asked.withColumn("error", F.when(F.col("generated_sql").isNull(), F.lit("no statement generated")).otherwise(F.col("error")))
    return _append(spark, asked, star.table("query_audit"), log_path)


def _append(spark: SparkSession, runs: DataFrame, audit: DataFrame, log_path: str | None) -> DataFrame:
    """Audit `runs` in the log at `log_path`, after the highest id so far; returns the new rows only."""
    log_path = log_path or workspace(spark, "query_audit")
    last = max_key(audit, "id")
    try:
        last = max(last, max_key(spark.read.schema(QUERY_AUDIT).parquet(log_path), "id"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    count = runs.count()
    last = claim_range(spark, f"{log_path}/_ids", count, above=last)
    append_audit(audit_records(runs, last), log_path)
    return spark.read.schema(QUERY_AUDIT).parquet(log_path).filter(F.col("id").between(last + 1, last + count))


def audit_append(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append one audit entry per evaluation run, continuing the log's ids; returns the new rows."""

    star = Star(spark, root)
    return _append(spark, star.table("eval_runs"), star.table("query_audit"), log_path)


# --- Vectors -------------------------------------------------------------------------------


def search_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k catalogue products nearest to each search request, exact."""

    star = Star(spark, root)
    ranked = nearest_by_clusters(star.products, star.table("search_requests"), k)
    return ranked.join(star.products.select("product_id", "product_name"), "product_id").select(
        "request_id", "rank", "product_id", "product_name", "distance"
    )


def search_products_by_text(spark: SparkSession, root: str, k: int = 5, encoder_factory=None) -> DataFrame:
    """The k products whose sentences best fit each typed search text, both encoded by one encoder."""

    star = Star(spark, root)
    factory = encoder_factory or (lambda: HashingEncoder(384))
    sentences = star.products.select("product_id", product_sentence().alias("product_text"))
    products = embed(sentences, "product_text", factory).select("product_id", "embedding")
    requests = embed(star.table("search_requests").select("request_id", "query_text"), "query_text", factory)
    ranked = nearest(products, requests.select("request_id", "embedding"), k)
    return ranked.join(star.products.select("product_id", "product_name", "category", "brand"), "product_id").select(
        "request_id", "rank", "product_id", "product_name", "category", "brand", "distance"
    )


def approx_nearest_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k nearest products per request through a k-means inverted-file index."""

    star = Star(spark, root)
    return approx_nearest(star.products, star.table("search_requests"), k)


def embed_products(spark: SparkSession, root: str, out: str | None = None, encoder_factory=None, store: str | None = None) -> DataFrame:
    """Embed each product's sentence and write the updated catalogue to a new folder.

    Vectors are kept in the folder `store` by the content of their text. A later
    run with the same folder and encoder encodes only new and changed sentences.
    """

    star = Star(spark, root)
    factory = encoder_factory or (lambda: HashingEncoder(384))
    texts = star.products.select("product_id", product_sentence().alias("product_text"))
    vectors = embed_new(texts, "product_text", factory, store or workspace(spark, "product_vectors"))
    updated = keyed_update(star.products, vectors.select("product_id", "embedding"), "product_id", "embedding")
    out = out or workspace(spark, "products")
    updated.write.mode("overwrite").parquet(out)
    stored = spark.read.schema(PRODUCTS).parquet(out)
    return stored.select("product_id", product_sentence().alias("product_text"), "embedding")


# --- Loads and refreshes ------------------------------------------------------------------


def ingest_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the export into orders, order_lines, rejects and metrics; returns the loaded lines.

    The lines are read back from the written tables (order_lines joined to
    orders), so the result shows what the load stored.
    """

    star = Star(spark, root)
    out = out or workspace(spark, "ingest_export")
    load_export(star.export, star.products, out)
    lines = spark.read.schema(ORDER_LINES).parquet(f"{out}/order_lines")
    orders = spark.read.schema(ORDERS).parquet(f"{out}/orders")
    return lines.join(orders.select("order_id", "customer_id", "order_date"), "order_id").select(*LINE_COLUMNS)


def quarantine_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every export row that cannot be loaded, with raw and cleaned values and its reasons.

    The rejects are also written as CSV with a header under `out`, replacing
    any earlier file.
    """

    rej = Star(spark, root).loaded.rejects
    write_rejects(rej, out or workspace(spark, "rejects"))
    return rej


def build_storage_costs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Price the latest stock counts into the storage_costs table, replacing the previous one."""

    out = out or workspace(spark, "storage_costs")
    overwrite(Star(spark, root).storage_costs, out)
    return spark.read.schema(STORAGE_COSTS).parquet(out)


def latest_stock_counts(spark: SparkSession, root: str, state: str | None = None, out: str | None = None) -> DataFrame:
    """Upsert the stock counts into a current-state table by (warehouse, product, day).

    `state` is the current table (none for a first load); the merged table is
    written to `out`, never over the table being read.
    """

    current = spark.read.parquet(state) if state else None
    merged = merge_counts(current, Star(spark, root).table("stock_counts"))
    out = out or workspace(spark, "stock_state")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def star_tables(star: Star) -> dict[str, DataFrame]:
    """The star schema's tables as they would be published."""

    return {
        "orders": star.headers,
        "order_lines": number_lines(star.lines).select("order_line_id", "order_id", "product_id", "qty_cartons", "unit_price", "unit_cost"),
        "deliveries": star.deliveries,
        "storage_costs": star.storage_costs,
        "customers": star.customers,
        "products": star.products,
        "suppliers": star.table("suppliers"),
        "dates": star.calendar,
    }


def publish_star(spark: SparkSession, root: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Full refresh of the star: write a new version, check it, publish it only if all checks pass.

    Returns the check table. With violations the previous star stays the
    published one; `strict` makes the job raise instead of returning the report.
    """

    return publish(spark, star_tables(Star(spark, root, snapshot=True)), target or workspace(spark, "publish"), raise_on_violation=strict)


def refresh_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load what the star's constraints allow, quarantine the rest, publish, and report each month.

    The report reads the published tables only. Quarantined rows are under
    `target`/quarantine, in a folder per run and table, each with its reason.
    """
    star = Star(spark, root, snapshot=True)
    target = target or workspace(spark, "warehouse")
    publish(spark, loadable_tables(star, f"{target}/quarantine/{uuid.uuid4().hex}"), target)
    return monthly_business(lambda name: read_published(spark, target, name))


# --- Streams ---------------------------------------------------------------------------------


def delivery_kpis_stream(spark: SparkSession, root: str, work: str | None = None, dims: Sequence[str] = ("region",)) -> DataFrame:
    """Running delivery KPIs per region, kept by a restartable stream over deliveries and the export's orders.

    Either may arrive first.
    """

    star = Star(spark, root)
    work = work or workspace(spark, "delivery_kpis_stream")
    orders = stream_orders(spark, stream_path(root, "export_rows"), star.products)
    q = start_delivery_kpis(spark, stream_path(root, "deliveries"), orders, star.customers, f"{work}/kpis", f"{work}/checkpoint", dims=dims)
    q.awaitTermination()
    return delivery_kpis_table(spark, f"{work}/kpis", dims)


def delivery_kpis_by_route_month_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Running delivery KPIs per route and order month; late records update the month they belong to."""
    return delivery_kpis_stream(spark, root, work, ROUTE_MONTH)


def sales_mart_incremental(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Monthly sales per channel and category, kept current as export workbooks arrive in any order."""

    star = Star(spark, root)
    work = work or workspace(spark, "sales_mart")
    q = start_sales_mart(spark, stream_path(root, "export_rows"), star, f"{work}/mart", f"{work}/rejects", f"{work}/checkpoint")
    q.awaitTermination()
    return sales_mart(spark, f"{work}/mart")


def ingest_export_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the export through cleaning and quarantine; returns the appended clean lines."""

    star = Star(spark, root)
    work = work or workspace(spark, "ingest_export_stream")
    q = start_export_ingest(spark, stream_path(root, "export_rows"), star.products, f"{work}/order_lines", f"{work}/rejects", f"{work}/checkpoint")
    q.awaitTermination()
    return ingested_lines(spark, f"{work}/order_lines")


def storage_costs_incremental(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep storage costs current from a restartable stream of stock-count batches."""

    star = Star(spark, root)
    work = work or workspace(spark, "storage_costs_incremental")
    q = start_storage_costs(
        spark, stream_path(root, "stock_counts"), star.products, star.table("storage_rates"),
        f"{work}/storage_costs", f"{work}/checkpoint",
    )
    q.awaitTermination()
    return storage_costs_table(spark, f"{work}/storage_costs")


# --- Further reports ---------------------------------------------------------------------------


def storage_cost_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Storage rows and cost per warehouse and calendar month, cost rounded to cents after summing."""
    star = Star(spark, root)
    cal = F.broadcast(star.calendar.select(F.col("date").alias("cost_date"), "year", "month"))
    rows = star.priced_storage.join(cal, "cost_date")
    return agg.storage_totals(rows, ["warehouse_id", "year", "month"])


def delivery_kpis_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Delivery KPIs per sales channel of the ordering customer, worst breach rate first."""
    return agg.delivery_kpis_ranked(Star(spark, root).performance, "channel")
