"""The command-line runner writes results, and the export is dealt out only where a setting asks for it."""

import pytest

from palletwise.__main__ import main
from palletwise.sources.tables import EXPORT_PARTITIONS, read_export
from tests.conftest import data_dir


def test_export_partitions_follow_the_setting(spark):
    assert "Exchange" not in read_export(spark, data_dir("sf0.01"))._jdf.queryExecution().toString()
    spark.conf.set(EXPORT_PARTITIONS, "5")
    try:
        assert read_export(spark, data_dir("sf0.01")).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(EXPORT_PARTITIONS)


def test_command_line_writes_the_result(spark, scratch):
    main(["sales_totals", data_dir("sf0.001"), "--out", f"{scratch}/out", "--master", "local[2]"])
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert len(rows) == 1 and rows[0].lines > 0


def test_command_line_fails_when_a_load_is_refused(spark, scratch):
    # The export names customers that the customer table lacks.
    with pytest.raises(SystemExit) as stopped:
        main(["publish_star", data_dir("sf0.001"), "--out", f"{scratch}/report", "--master", "local[2]"])
    assert stopped.value.code == 1
    assert spark.read.parquet(f"{scratch}/report").filter("violations > 0").count() > 0
