"""Screening, scoring, grounding, domains and audit appends on rows built here."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from palletwise import jobs
from palletwise.operators.querylog import enum_domains, ungrounded
from palletwise.schemas import NARRATIONS
from palletwise.sources.claims import claim_range
from palletwise.sources.tables import read_table
from tests.conftest import data_dir


def test_grounding_strips_commas_and_final_stop(spark):
    # Made-up narrated answers and result cells.
    rows = [(1, 9, "Revenue was 1,234.50 and 7 lines. Margin 12.", ["1234.50", "7"]),
            (2, 9, "No figures here", []), (3, 9, "Total 5 and 5 again, then 6.", [None, "5"])]
    df = spark.createDataFrame(rows, NARRATIONS)
    assert sorted(map(tuple, ungrounded(df).collect())) == [(1, "12"), (3, "6")]


def test_domains_skip_columns_over_the_limit(spark):
    twenty = spark.createDataFrame([(f"v{i:02d}", f"w{i:02d}") for i in range(20)] + [(None, "w20")], "a string, b string")
    got = {(r.view_name, r.column_name): r["values"] for r in enum_domains({"t": twenty}, {"t": ["a", "b"]}, 20).collect()}
    assert list(got) == [("t", "a")] and got[("t", "a")] == [f"v{i:02d}" for i in range(20)]


def test_audit_append_continues_ids(spark, scratch):
    root = data_dir("sf0.01")
    appended = jobs.audit_append(spark, root, f"{scratch}/log")
    last = read_table(spark, root, "query_audit").agg(F.max("id")).first()[0]
    runs = read_table(spark, root, "eval_runs").count()
    ids = sorted(r.id for r in appended.collect())
    assert ids == list(range(last + 1, last + runs + 1))
    failed = appended.filter("error IS NOT NULL")
    assert failed.filter("generated_sql IS NOT NULL OR details IS NOT NULL").count() == 0
    assert appended.filter("error IS NULL AND details <> '{\"kind\":\"sql\"}'").count() == 0


def test_second_append_gives_new_ids_and_only_its_own_rows(spark, scratch):
    root = data_dir("sf0.001")
    first = {r.id for r in jobs.audit_append(spark, root, f"{scratch}/log").collect()}
    second = {r.id for r in jobs.audit_append(spark, root, f"{scratch}/log").collect()}
    assert len(first) == len(second) and not first & second
    assert sorted(first | second) == list(range(min(first), max(second) + 1))


# Made-up statements that try to leave the views, or to run code.
LEAVING = [
    "SELECT reflect/**/('java.lang.Math', 'abs', -1) FROM v",
    "SELECT identifier('ref' || 'lect')('java.lang.Math', 'abs', -1) FROM v",
    "SELECT try_reflect('java.lang.Math', 'abs', -1)",
    "SELECT * FROM identifier('global_temp.' || 'hidden')",
    "SELECT n FROM v WHERE n IN (SELECT id FROM identifier('global_temp.hidden'))",
    "SELECT * FROM range(2)",
    "SELECT n, (SELECT max(id) AS m FROM range(2)) FROM v",
    "SELECT * FROM (WITH x AS (SELECT * FROM global_temp.v) SELECT * FROM x)",
]
STAYING = [
    "SELECT * FROM (WITH x AS (SELECT n FROM v) SELECT sum(n) FROM x)",
    "SELECT a.n FROM v a JOIN V b ON a.n = b.n WHERE a.n = (SELECT max(n) FROM v)",
    "SELECT n FROM v WHERE n IN (SELECT col1 FROM VALUES (1), (2)) UNION ALL SELECT 2",
]


def test_a_question_numbers_the_lines_only_if_it_reads_their_key(spark):
    root = data_dir("sf0.001")
    lines = jobs.sales_totals(spark, root).first()[0]
    by_key = "SELECT max(order_line_id) - min(order_line_id) >= count(*) - 1 AS numbered, count(*) AS n FROM v_sales_margin"
    assert tuple(jobs.view_query(spark, root, by_key).first()) == (True, lines)
    assert "order_line_id" in jobs.view_query(spark, root, "SELECT * FROM sales_margin").filter("order_line_id > 0").columns
    plain = jobs.view_query(spark, root, "SELECT count(*) AS n FROM sales_margin")
    assert plain.first().n == lines and "keys" not in " ".join(plain.inputFiles())


def test_answer_questions_audits_every_run(spark, scratch):
    root = data_dir("sf0.01")
    log = jobs.answer_questions(spark, root, f"{scratch}/log").collect()
    assert len(log) == read_table(spark, root, "eval_runs").count()
    ok = [r for r in log if r.error is None]
    assert ok and all(r.generated_sql for r in ok)
    assert any((r.error or "").startswith("rejected: ") for r in log)


def test_filtered_distinct_products_gives_zero_when_nothing_matches(spark):
    from palletwise.operators.aggregates import distinct_products

    sales = spark.createDataFrame([("Lime", "Wholesale"), ("Lime", "Wholesale"), ("Kiwi", "Ecommerce")], "product_name string, channel string")
    assert distinct_products(sales, where=F.col("channel") == "Nowhere").collect()[0].products == 0
    assert distinct_products(sales, where=F.col("channel") == "Wholesale").collect()[0].products == 1
    assert sorted(map(tuple, distinct_products(sales, ["channel"]).collect())) == [("Ecommerce", 1), ("Wholesale", 1)]


def test_appends_at_the_same_time_get_ids_of_their_own(spark, scratch):
    root, log = data_dir("sf0.001"), f"{scratch}/log"
    with ThreadPoolExecutor(4) as pool:
        appended = list(pool.map(lambda _: [r.id for r in jobs.audit_append(spark, root, log).collect()], range(4)))
    ids = [i for batch in appended for i in batch]
    assert len(ids) == len(set(ids)) == 4 * len(appended[0]) and len(appended[0]) > 0
    assert sorted(ids) == sorted(r.id for r in spark.read.parquet(log).collect())


def test_claims_don_t_overlap(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        starts = list(pool.map(lambda _: claim_range(spark, f"{scratch}/ids", 10, above=5), range(24)))
    assert sorted(starts) == list(range(5, 245, 10))
    assert claim_range(spark, f"{scratch}/ids", 1, above=1000) == 1000
