"""The star schema, built lazily from a folder of raw tables.

Nothing is computed until a query runs: each property is a DataFrame plan,
so a query that reads only the sales view never touches deliveries, and
Catalyst prunes every scan to the columns that query uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from palletwise.operators.dimensions import calendar
from palletwise.operators.storage import latest_counts, price_counts, storage_costs
from palletwise.plans.ingest import IngestResult, flag_export, from_flagged, ingest, number_lines, with_headers
from palletwise.plans.views import delivery_performance, distinct_deliveries, sales_of_lines, storage_cost
from palletwise.schemas import CALENDAR_END, CALENDAR_START
from palletwise.session import materialize, prepare
from palletwise.sources.tables import read_export, read_table


class Star:
    """Raw tables under `root` and the star schema derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start: str = CALENDAR_START,
        end: str = CALENDAR_END,
        snapshot: bool = False,
    ):
        """`snapshot` writes the cleaned export once (checkpoint or shared table), for
        queries that read lines and headers several times; otherwise every use
        re-derives them from the raw export."""
        self.spark = prepare(spark)
        self.root = root
        self.start, self.end = start, end
        self.snapshot = snapshot

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def export(self) -> DataFrame:
        return read_export(self.spark, self.root)

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def loaded(self) -> IngestResult:
        if self.snapshot:
            return from_flagged(materialize(flag_export(self.export, self.products), "flagged_export"))
        return ingest(self.export, self.products)

    @property
    def lines(self) -> DataFrame:
        """Clean order lines (no surrogate key)."""
        return self.loaded.lines

    @property
    def headers(self) -> DataFrame:
        return self.loaded.headers

    @cached_property
    def numbered_lines(self) -> DataFrame:
        return number_lines(self.lines)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar(self.spark, self.start, self.end)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Deliveries with exact repeated rows collapsed."""
        return distinct_deliveries(self.table("deliveries"))

    @cached_property
    def storage_costs(self) -> DataFrame:
        """The keyed storage_costs fact."""
        return storage_costs(self.table("stock_counts"), self.products, self.table("storage_rates"))

    @cached_property
    def priced_storage(self) -> DataFrame:
        """Storage-cost rows without the surrogate key, for aggregates."""
        return price_counts(latest_counts(self.table("stock_counts")), self.products, self.table("storage_rates"))

    def sales(self, numbered: bool = False) -> DataFrame:
        """The sales view; `numbered` adds order_line_id."""
        lines = self.numbered_lines if numbered else self.lines
        return sales_of_lines(with_headers(lines), self.customers, self.products, self.calendar)

    def sales_with_customer(self) -> DataFrame:
        """The sales view keeping the ordering customer's id."""
        return sales_of_lines(with_headers(self.lines), self.customers, self.products, self.calendar, extra=("customer_id",))

    @cached_property
    def performance(self) -> DataFrame:
        return delivery_performance(self.deliveries, self.headers, self.customers)

    def storage(self, keyed: bool = False) -> DataFrame:
        """The storage view; `keyed` adds storage_cost_id."""
        facts = self.storage_costs if keyed else self.priced_storage
        return storage_cost(facts, self.products, self.calendar)
