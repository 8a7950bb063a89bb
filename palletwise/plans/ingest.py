"""From the raw accounting export to typed order lines, rejects and headers.

One projection cleans every export row and a lookup join on the canonical
key finds its product. Every later output -- clean lines, rejects, headers,
load metrics -- is a filter or aggregate of that one flagged frame, so a load
cleans the export once: `load_export` writes the flagged frame to the shared
checkpoint location and derives every output from that copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window, functions as F

from palletwise.functions.cleaning import (
    canonical_key,
    clean_money,
    clean_quantity,
    date_style,
    parse_date,
    reject_reason,
)
from palletwise.operators.keys import assign_keys
from palletwise.session import materialize

LINE_COLUMNS = ["order_id", "customer_id", "order_date", "product_id", "qty_cartons", "unit_price", "unit_cost"]
REJECT_COLUMNS = [
    "source_file", "sheet_row", "order_date_raw", "product_raw", "qty_raw", "order_id",
    "qty_cartons", "product_id", "order_date", "reject_reason",
]
# Order in which clean lines receive their surrogate order_line_id.
LINE_KEY_ORDER = ["order_id", "product_id", "qty_cartons", "unit_price", "unit_cost"]
IMPORT_SOURCE = "accounting_import"
IMPORT_STATUS = "fulfilled"


class LoadCheckError(RuntimeError):
    """A load check found violations; no target was written."""


def product_lookup(products: DataFrame) -> DataFrame:
    """(canon, product_id) for the catalogue; a shared canonical key fails the query.

    The guard is part of the lookup table itself, so any plan that builds the
    lookup evaluates it for every catalogue key.
    """
    keyed = products.select("product_id", canonical_key("product_name").alias("canon"))
    grouped = keyed.groupBy("canon").agg(F.count(F.lit(1)).alias("_n"), F.min("product_id").alias("_id"))
    guard = F.raise_error(F.concat(F.lit("catalogue products share the canonical key: "), F.col("canon")))
    return grouped.select("canon", F.when(F.col("_n") > 1, guard).otherwise(F.col("_id")).alias("product_id"))


def key_collisions(products: DataFrame) -> DataFrame:
    """Canonical keys held by two or more catalogue products, with their sorted ids."""
    keyed = products.select("product_id", canonical_key("product_name").alias("canon"))
    return (
        keyed.groupBy("canon")
        .agg(F.count(F.lit(1)).alias("products"), F.sort_array(F.collect_list("product_id")).alias("product_ids"))
        .filter(F.col("products") > 1)
    )


def clean_export(raw: DataFrame) -> DataFrame:
    """Raw export rows with their raw texts kept beside the typed values."""
    style = date_style("order_date")
    return raw.select(
        "source_file",
        "sheet_row",
        F.col("order_date").alias("order_date_raw"),
        F.col("product").alias("product_raw"),
        F.col("qty_cartons").alias("qty_raw"),
        F.col("unit_price").alias("unit_price_raw"),
        F.col("unit_cost").alias("unit_cost_raw"),
        F.col("customer_id").alias("customer_id_raw"),
        F.col("order_id").alias("order_id_raw"),
        style.alias("date_style"),
        parse_date("order_date", style).alias("order_date"),
        canonical_key("product").alias("canon"),
        clean_quantity("qty_cartons").alias("qty_cartons"),
        clean_money("unit_price").alias("unit_price"),
        clean_money("unit_cost").alias("unit_cost"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        F.col("order_id").try_cast("bigint").alias("order_id"),
    )


def match_products(df: DataFrame, products: DataFrame, col: str = "product") -> DataFrame:
    """Add `canon` and the catalogue `product_id` matched on it (NULL when none matches)."""
    return df.withColumn("canon", canonical_key(col)).join(product_lookup(products), "canon", "left")


def flag_export(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Every export row, cleaned, matched to a product and given its reject_reason."""
    matched = clean_export(raw).join(product_lookup(products), "canon", "left")
    reason = reject_reason(F.col("qty_cartons"), F.col("product_id"), F.col("order_date"))
    return matched.withColumn("reject_reason", reason)


def clean_lines(flagged: DataFrame) -> DataFrame:
    """Rows that pass quarantine, repeats kept, as typed order lines."""
    return flagged.filter(F.col("reject_reason") == "").select(*LINE_COLUMNS)


def rejects(flagged: DataFrame) -> DataFrame:
    """Rows missing quantity, product or date, with raw and cleaned values; nothing imputed."""
    return flagged.filter(F.col("reject_reason") != "").select(
        "source_file", "sheet_row", "order_date_raw", "product_raw", "qty_raw",
        F.col("order_id_raw").alias("order_id"), "qty_cartons", "product_id", "order_date", "reject_reason",
    )


def quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, rejects): two complementary filters of the flagged rows; nothing is imputed."""
    return clean_lines(flagged), rejects(flagged)


def _bounds() -> dict[str, F.Column]:
    """Lowest and highest customer and date, as aggregates over an order's lines."""
    return {
        "_c_lo": F.min("customer_id"), "_c_hi": F.max("customer_id"),
        "_d_lo": F.min("order_date"), "_d_hi": F.max("order_date"),
    }


def header_bounds(lines: DataFrame) -> DataFrame:
    """Per order, the lowest and highest customer and date of its lines (one shuffle)."""
    return lines.groupBy("order_id").agg(*[c.alias(name) for name, c in _bounds().items()])


def _disagrees() -> F.Column:
    return (F.col("_c_lo") != F.col("_c_hi")) | (F.col("_d_lo") != F.col("_d_hi"))


def _agreed() -> F.Column:
    """True, or an error that names the order where its lines disagree."""
    guard = F.raise_error(F.concat(F.lit("order lines disagree on customer or date, order "), F.col("order_id").cast("string")))
    return F.when(_disagrees(), guard.cast("boolean")).otherwise(F.lit(True))


def with_headers(lines: DataFrame) -> DataFrame:
    """Each clean line with its order's customer and date in place of its own; disagreeing lines fail the query.

    One shuffle by order serves lines and headers alike, so the export is
    read once. An order's lines meet in one task, which spills them if they
    are many.
    """
    order = Window.partitionBy("order_id")
    bounded = lines.filter(F.col("order_id").isNotNull()).select("*", *[c.over(order).alias(name) for name, c in _bounds().items()])
    own = [c for c in lines.columns if c not in ("customer_id", "order_date")]
    return bounded.filter(_agreed()).select(*own, F.col("_c_lo").alias("customer_id"), F.col("_d_lo").alias("order_date"))


def header_conflicts(lines: DataFrame) -> DataFrame:
    """Orders whose lines disagree on customer or date, with the distinct counts.

    Bounds find the conflicting orders in one partial-aggregated pass; only
    their lines are counted distinctly.
    """
    bad = header_bounds(lines).filter(_disagrees()).select("order_id")
    return (
        lines.join(bad, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count_distinct("customer_id").alias("customers"), F.count_distinct("order_date").alias("dates"))
    )


def order_headers(lines: DataFrame, source: str = IMPORT_SOURCE, status: str = IMPORT_STATUS) -> DataFrame:
    """One header per order with a clean line; disagreeing lines fail the query.

    The check is a filter, so it runs whichever columns a caller keeps.
    """
    return header_bounds(lines).filter(_agreed()).select(
        "order_id",
        F.col("_c_lo").cast("bigint").alias("customer_id"),
        F.col("_d_lo").cast("date").alias("order_date"),
        F.lit(source).alias("source"),
        F.lit(status).alias("status"),
    )


def load_metrics(flagged: DataFrame) -> DataFrame:
    """One-row summary of a load, from a single aggregate over the flagged rows."""
    clean = F.col("reject_reason") == ""
    m = flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("date_style") == "iso").alias("iso_dates"),
        F.count_if(F.col("date_style") == "slash").alias("slash_dates"),
        F.count_if(F.col("date_style") == "long").alias("long_dates"),
        F.count_if(F.col("order_date").isNull()).alias("unparsed_dates"),
        F.count_if(F.col("product_id").isNull()).alias("unmatched_products"),
        F.count_if(~clean).alias("rejected"),
        F.count_if(clean).alias("clean"),
        F.count_distinct(F.when(clean, F.col("order_id"))).alias("orders"),
    )
    return m.select(
        "rows_read", "iso_dates", "slash_dates", "long_dates", "unparsed_dates", "unmatched_products",
        F.try_divide(F.col("unmatched_products").cast("double"), F.col("rows_read").cast("double")).alias("unmatched_rate"),
        "rejected", "clean", "orders",
    )


def number_lines(lines: DataFrame, start: int | F.Column = 0) -> DataFrame:
    """Order lines with surrogate `order_line_id` after the highest existing key."""
    keyed = assign_keys(lines, "order_line_id", LINE_KEY_ORDER, start=start)
    return keyed.select("order_line_id", *[c for c in lines.columns])


@dataclass
class IngestResult:
    """The outputs of one export load, all derived from `flagged`."""

    flagged: DataFrame
    lines: DataFrame
    rejects: DataFrame
    headers: DataFrame
    metrics: DataFrame


def from_flagged(flagged: DataFrame) -> IngestResult:
    """Lines, rejects, headers and metrics derived from already flagged export rows."""
    lines, rejected = quarantine(flagged)
    return IngestResult(flagged, lines, rejected, order_headers(lines), load_metrics(flagged))


def ingest(raw: DataFrame, products: DataFrame, persist: bool = False) -> IngestResult:
    """Clean, match and quarantine the export; derive lines, rejects, headers and metrics."""
    flagged = flag_export(raw, products)
    if persist:
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    return from_flagged(flagged)


def load_export(raw: DataFrame, products: DataFrame, out: str, start: int = 0) -> IngestResult:
    """Run the whole export load into the folder `out`.

    All checks run before the first write: a canonical-key collision in the
    catalogue or an order whose clean lines disagree raises LoadCheckError
    and nothing is written. Then the rejects CSV, the order headers, the
    numbered order lines and the load metrics replace any earlier output, so
    a rerun over the same input writes the same tables.
    """
    if key_collisions(products).limit(1).count():
        raise LoadCheckError("catalogue products share a canonical key")
    # The flagged rows are written once to the shared checkpoint location, so every
    # output below reads them back instead of re-cleaning the export, even after an
    # executor is lost.
    result = from_flagged(materialize(flag_export(raw, products), "flagged_export"))
    if header_bounds(result.lines).filter(_disagrees()).limit(1).count():
        raise LoadCheckError("clean lines of an order disagree on customer or date")
    result.rejects.write.mode("overwrite").option("header", True).csv(f"{out}/rejects")
    result.headers.write.mode("overwrite").parquet(f"{out}/orders")
    lines = number_lines(result.lines, start).select("order_line_id", "order_id", "product_id", "qty_cartons", "unit_price", "unit_cost")
    lines.write.mode("overwrite").parquet(f"{out}/order_lines")
    result.metrics.write.mode("overwrite").parquet(f"{out}/load_metrics")
    return result
