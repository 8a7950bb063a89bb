"""Data-quality jobs: the constraints a Parquet warehouse does not enforce.

Each returns a DataFrame of violations or counts; loaders raise when a count
is not zero. Anti joins find orphans, grouped counts find duplicate keys, and
one aggregate counts NULLs, so every check is a single distributed pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F


def duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count as `copies`."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with the number of rows whose key occurs more than once."""
    return duplicates(df, keys).agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("violations"))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, nulls) for each column, from one aggregate."""
    g = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in cols])
    return g.select(F.inline(arr))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows, repeats included, whose non-NULL `column` matches no parent key."""
    keys = parent.select(F.col(parent_key or column).alias(column))
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def orphan_counts(checks: Mapping[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """(foreign_key, orphans) for named (child, column, parent, parent_key) checks."""
    frames = [
        orphans(child, col, parent, pkey).agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(name).alias("foreign_key"), "orphans")
        for name, (child, col, parent, pkey) in checks.items()
    ]
    return _union(frames)


def childless(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Distinct parent keys with no child row."""
    return parent.select(key).distinct().join(child.select(key), key, "left_anti")


def reason_counts(rejects: DataFrame) -> DataFrame:
    """Rejected rows per full reject_reason, most frequent first."""
    counts = rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), "reject_reason")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows) per table, repeats included."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()])


def coverage(dates: DataFrame, col: str) -> DataFrame:
    """First and last day, distinct days, and the days between with no row."""
    g = dates.agg(F.min(col).alias("first_day"), F.max(col).alias("last_day"), F.count_distinct(col).alias("order_days"))
    span = F.datediff("last_day", "first_day") + 1
    return g.select("first_day", "last_day", "order_days", (span - F.col("order_days")).cast("bigint").alias("missing_days"))


def margin_profile(lines: DataFrame) -> DataFrame:
    """Lowest and mean line margin, and lines lacking a price or cost."""
    margin = (F.col("unit_price") - F.col("unit_cost")) * F.col("qty_cartons")
    g = lines.agg(
        F.min(margin).alias("_min"),
        F.sum(margin).alias("_sum"),
        F.count(margin).alias("_n"),
        F.count_if(F.col("unit_price").isNull() | F.col("unit_cost").isNull()).alias("null_money_lines"),
    )
    mean = F.round(F.try_divide(F.col("_sum").cast("decimal(30,4)"), F.col("_n").cast("decimal(20,0)")), 2)
    return g.select(
        F.col("_min").cast("decimal(23,2)").alias("min_margin"),
        mean.cast("decimal(23,2)").alias("mean_margin"),
        "null_money_lines",
    )


def reconcile(name: str, fact: DataFrame, view: DataFrame, measure) -> DataFrame:
    """Row counts and a measure's totals of a fact and of the view built on it."""
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.coalesce(measure(df), F.lit(0)).cast("decimal(38,2)").alias(f"{prefix}_total"),
        ).withColumn("view_name", F.lit(name))

    j = side(fact, "fact").join(side(view, "view"), "view_name")
    return j.select("view_name", "fact_rows", "view_rows", "fact_total", "view_total")


def by_source(headers: DataFrame) -> DataFrame:
    """Order headers per source system."""
    return headers.groupBy("source").agg(F.count(F.lit(1)).alias("orders"))


def vector_profile(df: DataFrame, col: str, dim: int, name: str) -> DataFrame:
    """Rows, rows with a vector, and vectors whose width is not `dim`."""
    v = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("with_vector"),
        F.count_if(v.isNotNull() & (F.size(v) != dim)).alias("wrong_width"),
    ).select(F.lit(name).alias("table_name"), "rows", "with_vector", "wrong_width")


def export_repeats(raw: DataFrame) -> DataFrame:
    """Workbook rows (file, row number) that occur more than once in the export."""
    return duplicates(raw, ["source_file", "sheet_row"])


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
