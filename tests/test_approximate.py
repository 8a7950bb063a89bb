"""Approximate aggregates stay within their stated error of the exact answer."""

import pytest

from palletwise import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_distinct_products_within_five_percent(spark, sf):
    root = data_dir(sf)
    exact = {r.channel: r.products for r in jobs.distinct_products_by_channel(spark, root).collect()}
    approx = {r.channel: r.products for r in jobs.approx_distinct_products_by_channel(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for channel, n in exact.items():
        assert abs(approx[channel] - n) <= (5 if n < 100 else 0.05 * n), channel


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_error(spark, sf):
    root = data_dir(sf)
    delays = {}
    for r in jobs.delivery_performance(spark, root).filter("delay_hours IS NOT NULL").select("region", "delay_hours").collect():
        delays.setdefault(r.region, []).append(r.delay_hours)
    for r in jobs.approx_delay_quantiles_by_region(spark, root).collect():
        values = sorted(delays[r.region])
        n = len(values)
        assert r.deliveries == n
        for q, got in ((0.5, r.p50_delay_hours), (0.95, r.p95_delay_hours)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            # Some rank of the returned value lies within 0.01 n of the exact rank q n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r.region, q)
