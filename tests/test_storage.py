"""Stock-count merges: order- and split-independent, and the stream equals the batch build."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter, functions as F

from palletwise.operators.storage import latest_counts, merge_counts, storage_costs
from palletwise.schemas import STOCK_COUNTS
from palletwise.sources.tables import read_table
from palletwise.streaming.storage import start_storage_costs, storage_costs_table
from tests.conftest import data_dir

STATE = ["warehouse_id", "product_id", "count_date", "count_id", "pallets_stored", "counted_at"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*STATE).collect())


def test_later_count_wins_and_late_old_counts_change_nothing(spark):
    day = dt.date(2024, 3, 1)
    counts = spark.createDataFrame([
        (1, 1, 7, day, Decimal("5.00"), dt.datetime(2024, 3, 1, 9)),
        (2, 1, 7, day, None, dt.datetime(2024, 3, 2, 9)),  # a later recount with no value still wins
        (3, 1, 7, day, Decimal("9.00"), dt.datetime(2024, 3, 1, 8)),  # recorded late, counted earlier
        (4, 1, 8, day, Decimal("1.00"), dt.datetime(2024, 3, 1, 9)),
        (5, 1, 8, day, Decimal("2.00"), dt.datetime(2024, 3, 1, 9)),  # tie on counted_at: higher id wins
    ], STOCK_COUNTS)
    got = {(r.product_id): (r.count_id, r.pallets_stored) for r in latest_counts(counts).collect()}
    assert got == {7: (2, None), 8: (5, Decimal("2.00"))}


def test_merge_in_any_batch_split_gives_the_same_table(spark):
    counts = read_table(spark, data_dir("sf0.01"), "stock_counts")
    whole = rows(merge_counts(None, counts))
    a, b, c = counts.randomSplit([0.3, 0.3, 0.4], seed=3)
    state = None
    for batch in (c, a, b, a):  # out of order, with a replayed batch
        state = merge_counts(state, batch)
    assert rows(state) == whole


def test_stream_of_batches_with_restart_equals_batch_build(spark, scratch):
    root = data_dir("sf0.01")
    counts = read_table(spark, root, "stock_counts")
    products, rates = read_table(spark, root, "products"), read_table(spark, root, "storage_rates")
    feed = f"{scratch}/feed"
    parts = counts.orderBy(F.rand(5)).withColumn("b", (F.monotonically_increasing_id() % 4)).cache()
    args = (spark, feed, products, rates, f"{scratch}/costs", f"{scratch}/checkpoint")
    for b in range(4):
        parts.filter(F.col("b") == b).drop("b").write.mode("append").parquet(feed)
        if b == 1:
            start_storage_costs(*args, files_per_batch=1).awaitTermination()  # stop half way
    start_storage_costs(*args, files_per_batch=1).awaitTermination()  # restart from the checkpoint
    cols = ["warehouse_id", "product_id", "cost_date", "pallets_stored", "cost_per_pallet_day", "daily_cost"]
    want = sorted(tuple(r) for r in storage_costs(counts, products, rates).select(*cols).collect())
    got = sorted(tuple(r) for r in storage_costs_table(spark, f"{scratch}/costs").collect())
    assert got == want


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_stream_stopped_between_two_writes_loses_nothing(spark, scratch, monkeypatch, writes):
    root = data_dir("sf0.001")
    counts = read_table(spark, root, "stock_counts")
    products, rates = read_table(spark, root, "products"), read_table(spark, root, "storage_rates")
    args = (spark, f"{scratch}/feed", products, rates, f"{scratch}/costs", f"{scratch}/checkpoint")
    first, second = counts.filter("count_id % 2 = 0"), counts.filter("count_id % 2 = 1")
    first.write.parquet(f"{scratch}/feed")
    start_storage_costs(*args).awaitTermination()
    before = sorted(map(tuple, storage_costs_table(spark, f"{scratch}/costs").collect()))
    second.write.mode("append").parquet(f"{scratch}/feed")

    # The second batch writes twice; `writes` of them happen before the stop.
    done, write = [], DataFrameWriter.parquet

    def stopping(writer, *a, **k):
        if len(done) == writes:
            raise RuntimeError("stopped")
        write(writer, *a, **k)
        done.append(a)
        if len(done) == writes == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(Exception, match="stopped"):
            start_storage_costs(*args).awaitTermination()
    want = sorted(tuple(r)[1:] for r in storage_costs(counts, products, rates).collect())
    order = lambda df: sorted(map(tuple, df.collect()))
    assert order(storage_costs_table(spark, f"{scratch}/costs")) == (want if writes == 2 else before)
    start_storage_costs(*args).awaitTermination()
    assert order(storage_costs_table(spark, f"{scratch}/costs")) == want
