"""Declared schemas of the raw inputs and of the star schema.

Parquet files carry no constraints, so every table is read with an explicit
StructType; keys and NOT NULL rules are enforced by the jobs in
`palletwise.operators.quality` instead.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampType()
MONEY = T.DecimalType(12, 2)
PALLETS = T.DecimalType(10, 2)
VECTOR = T.ArrayType(T.FloatType())


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Raw accounting export: every cell as text, as exported, plus its provenance.
EXPORT_TEXT_COLUMNS = ["order_date", "customer_id", "product", "qty_cartons", "unit_price", "unit_cost", "order_id"]
EXPORT_ROWS = _struct(*[(c, S) for c in EXPORT_TEXT_COLUMNS], ("source_file", S), ("sheet_row", I))

PRODUCTS = _struct(
    ("product_id", L), ("product_name", S), ("category", S), ("brand", S), ("supplier_id", L),
    ("unit", S), ("shelf_life_days", I), ("default_unit_cost", MONEY), ("default_unit_price", MONEY),
    ("embedding", VECTOR),
)
SUPPLIERS = _struct(("supplier_id", L), ("supplier_name", S), ("country", S))
STORAGE_RATES = _struct(("category", S), ("cost_per_pallet_day", MONEY))
CUSTOMERS = _struct(("customer_id", L), ("customer_name", S), ("channel", S), ("region", S), ("city", S))
DELIVERIES = _struct(
    ("delivery_id", L), ("order_id", L), ("route", S), ("dispatched_at", TS), ("planned_eta", TS),
    ("delivered_at", TS), ("temp_excursion", B),
)
STOCK_COUNTS = _struct(
    ("count_id", L), ("warehouse_id", L), ("product_id", L), ("count_date", D),
    ("pallets_stored", PALLETS), ("counted_at", TS),
)
QUERY_AUDIT = _struct(
    ("id", L), ("asked_at", TS), ("question", S), ("generated_sql", S), ("error", S), ("model", S), ("details", S),
)
# The first version of the audit log: no model or details, and a row count.
QUERY_AUDIT_V1 = _struct(
    ("id", L), ("asked_at", TS), ("question", S), ("generated_sql", S), ("error", S), ("row_count", I),
)
EVAL_RUNS = _struct(
    ("run_id", L), ("question", S), ("expected", T.DecimalType(20, 4)), ("run", I), ("model", S),
    ("generated_sql", S), ("got", S), ("error", S), ("ran_at", TS),
)
NARRATIONS = _struct(("answer_id", L), ("audit_id", L), ("answer", S), ("cells", T.ArrayType(S)))
SEARCH_REQUESTS = _struct(("request_id", L), ("query_text", S), ("embedding", VECTOR), ("requested_at", TS))

RAW_TABLES = {
    "export_rows": EXPORT_ROWS,
    "products": PRODUCTS,
    "suppliers": SUPPLIERS,
    "storage_rates": STORAGE_RATES,
    "customers": CUSTOMERS,
    "deliveries": DELIVERIES,
    "stock_counts": STOCK_COUNTS,
    "query_audit": QUERY_AUDIT,
    "eval_runs": EVAL_RUNS,
    "narrations": NARRATIONS,
    "search_requests": SEARCH_REQUESTS,
}

# Star-schema tables written by the loaders.
ORDERS = _struct(("order_id", L), ("customer_id", L), ("order_date", D), ("source", S), ("status", S))
ORDER_LINES = _struct(
    ("order_line_id", L), ("order_id", L), ("product_id", L), ("qty_cartons", I),
    ("unit_price", MONEY), ("unit_cost", MONEY),
)
DATES = _struct(
    ("date", D), ("year", I), ("quarter", I), ("month", I), ("month_name", S), ("week", I),
    ("day_of_week", I), ("day_name", S), ("is_weekend", B),
)
STORAGE_COSTS = _struct(
    ("storage_cost_id", L), ("warehouse_id", L), ("product_id", L), ("cost_date", D),
    ("pallets_stored", PALLETS), ("cost_per_pallet_day", MONEY), ("daily_cost", T.DecimalType(23, 4)),
)

# Column defaults of the star tables, applied when an append omits the column.
DEFAULTS = {
    "products": {"unit": "carton"},
    "orders": {"source": "system", "status": "fulfilled"},
    "deliveries": {"temp_excursion": False},
}

# The calendar the warehouse reports over.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2025-12-31"
