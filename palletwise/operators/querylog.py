"""The query log: screening, running and auditing questions, and scoring answers.

Every job here is a DataFrame job over tables of statements, runs, answers
and log rows. Only `run_statements` plans caller SQL, one distinct accepted
statement at a time, because a SQL text can only be planned by the session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T
from palletwise.operators.keys import assign_keys
from palletwise.sources.sinks import append_beside_others

DETAILS_SCHEMA = "kind string, columns array<string>"
AUDIT_COLUMNS = ["id", "asked_at", "question", "generated_sql", "error", "model", "details"]
# A figure in prose: a digit, then digits or thousands commas, an optional point and decimals.
FIGURE = r"\d[\d,]*\.?\d*"
SCORE_TOLERANCE = "0.01"
# Phrases of the evaluation questions and the measures they ask for; the first that fits counts.
QUESTION_MEASURES = [
    ("mango", "mango_products"),
    ("wholesale", "wholesale_revenue"),
    ("north", "north_margin"),
    ("south", "south_mean_delay"),
    ("ecommerce", "ecommerce_products"),
    ("on time", "on_time_pct"),
    ("excursion", "excursions"),
    ("storage cost", "total_storage_cost"),
    ("cartons", "total_cartons"),
    ("total margin", "total_margin"),
]


def recent(audit: DataFrame, k: int = 10) -> DataFrame:
    """The k newest log rows, ties to the higher id, with parsed details."""
    details = F.from_json("details", DETAILS_SCHEMA)
    top = audit.orderBy(F.col("asked_at").desc(), F.col("id").desc()).limit(k)
    return top.select(
        "id", "asked_at", "question", "model", F.col("error").isNotNull().alias("failed"),
        details["kind"].alias("kind"), details["columns"].alias("columns"),
    )


def audit_records(runs: DataFrame, last_id: int) -> DataFrame:
    """Audit rows for asked questions, numbered after the log's highest id.

    Success keeps the SQL and records {"kind":"sql"}, with the result's column
    names if `runs` has `columns`; failure keeps the error and stores NULL SQL
    and details. Result rows are never stored.
    """
    failed = F.col("error").isNotNull()
    named = ["columns"] if "columns" in runs.columns else []
    details = F.to_json(F.struct(F.lit("sql").alias("kind"), *named))
    rows = runs.select(
        "run_id",
        F.col("ran_at").alias("asked_at"),
        "question",
        F.when(failed, F.lit(None).cast("string")).otherwise(F.col("generated_sql")).alias("generated_sql"),
        F.when(failed, F.col("error")).alias("error"),
        "model",
        F.when(failed, F.lit(None).cast("string")).otherwise(details).alias("details"),
    )
    return assign_keys(rows, "id", ["run_id"], start=last_id).select(*AUDIT_COLUMNS)


def append_audit(records: DataFrame, log_path: str) -> None:
    """Append records to the log folder; existing files are never rewritten."""
    append_beside_others(records.select(*AUDIT_COLUMNS), log_path)


def with_true_answers(runs: DataFrame, gold: DataFrame) -> DataFrame:
    """`runs` with `expected` taken from `gold` (measure, value) where the question names a measure."""
    asked = F.lower("question")
    measure = F.coalesce(*[F.when(asked.contains(phrase), F.lit(name)) for phrase, name in QUESTION_MEASURES])
    found = runs.withColumn("measure", measure).join(gold, "measure", "left")
    return found.withColumn("expected", F.coalesce("value", "expected")).drop("measure", "value")


def ungrounded(answers: DataFrame) -> DataFrame:
    """(answer_id, figure) for figures of an answer found in none of its cells."""
    figs = answers.select("answer_id", F.explode(F.regexp_extract_all("answer", F.lit(FIGURE), 0)).alias("_f"))
    figs = figs.select("answer_id", F.regexp_replace(F.regexp_replace("_f", ",", ""), r"\.\z", "").alias("figure")).distinct()
    cells = answers.select("answer_id", F.explode("cells").alias("_c")).filter(F.col("_c").isNotNull())
    cells = cells.select("answer_id", F.regexp_replace("_c", ",", "").alias("figure"))
    return figs.join(cells, ["answer_id", "figure"], "left_anti")


def enum_domains(frames: Mapping[str, DataFrame], columns: Mapping[str, list[str]], limit: int = 20) -> DataFrame:
    """Sorted distinct values per chosen column, skipping columns with more than `limit` values.

    Distinct values are counted first, so no column's values are gathered
    unless there are at most `limit` of them.
    """
    parts = []
    for view, cols in columns.items():
        for c in cols:
            parts.append(frames[view].select(F.lit(view).alias("view_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    values = values.filter(F.col("value").isNotNull()).distinct()
    small = values.groupBy("view_name", "column_name").count().filter(F.col("count") <= limit).select("view_name", "column_name")
    kept = values.join(small, ["view_name", "column_name"], "left_semi")
    return kept.groupBy("view_name", "column_name").agg(F.array_sort(F.collect_list("value")).alias("values"))


# Functions that run Java code by name; a session for callers' SQL doesn't have them.
OUTSIDE_CALLS = ("reflect", "java_method", "try_reflect")
# Leaves of a plan that hold no relation's rows: no FROM clause, literal rows, and a name defined by WITH.
ROWLESS_LEAVES = ("OneRowRelation", "LocalRelation", "CTERelationRef")
USER_CODE = "org.apache.spark.sql.catalyst.expressions.UserDefinedExpression"


def view_session(spark: SparkSession, views: Mapping[str, DataFrame]) -> SparkSession:
    """A session of its own that sees the views, with direct file reads and calls of Java code off; the caller's stays as it is."""
    own = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        own.conf.set(key, spark.conf.get(key))
    own.conf.set("spark.sql.runSQLOnFiles", "false")
    functions = own._jsparkSession.sessionState().functionRegistry()
    for name in OUTSIDE_CALLS:
        functions.dropFunction(own._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name))
    for name, df in views.items():
        # A view belongs to the session that its DataFrame was made in, so the plan moves over.
        moved = own._jvm.org.apache.spark.sql.classic.Dataset.ofRows(own._jsparkSession, df._jdf.logicalPlan())
        DataFrame(moved, own).createOrReplaceTempView(name)
    return own


def _each(seq) -> Iterator:
    """Items of a Scala sequence."""
    return (seq.apply(i) for i in range(seq.length()))


def _kind(node) -> str:
    return node.getClass().getSimpleName()


def _is_view(node, views: Mapping[str, DataFrame]) -> bool:
    """Whether a plan node is one of the session's own `views`, not a global or stored one of that name."""
    if _kind(node) != "View" or not node.isTempView():
        return False
    name = node.desc().identifier()
    return name.database().isEmpty() and name.table().lower() in views


def outside_reads(session: SparkSession, plan, views: Mapping[str, DataFrame]) -> list[str]:
    """What an analysed plan reads or calls besides `views`, subqueries included.

    The walk stops at the views, whose own plans may read anything.
    """
    user_code = session._jvm.java.lang.Class.forName(USER_CODE, False, session._jsparkSession.getClass().getClassLoader())
    found, nodes = [], [plan]
    while nodes:
        node = nodes.pop()
        if _is_view(node, views):
            continue
        children = list(_each(node.children()))
        if _kind(node) == "View" or not children and _kind(node).rstrip("$") not in ROWLESS_LEAVES:
            found.append(node.simpleString(10))
            continue
        nodes += children + list(_each(node.subqueries()))
        expressions = list(_each(node.expressions()))
        while expressions:
            e = expressions.pop()
            if user_code.isInstance(e):
                found.append(e.toString())
            expressions += _each(e.children())
    return sorted(set(found))


def plan_statement(session: SparkSession, views: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Plan a screened statement in a `view_session`; one that reads more than `views` or calls outside code is refused."""
    planned = session.sql(statement)
    other = outside_reads(session, planned._jdf.queryExecution().analyzed(), views)
    if other:
        raise ValueError(f"the statement uses more than the views: {'; '.join(other)}")
    return planned


def unnumbered(key: str) -> Column:
    """Stands in for a costly surrogate key until `needs_key` shows that a statement uses it; reading it fails."""
    return F.raise_error(F.lit(f"{key} is not numbered")).cast("bigint").alias(key)


def needs_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Whether `df` still reads an `unnumbered` key of that name once unused columns are pruned."""
    nodes, marks = [df._jdf.queryExecution().optimizedPlan()], [f"{key} is not numbered" for key in keys]
    while nodes:
        node = nodes.pop()
        nodes += [*_each(node.children()), *_each(node.subqueries())]
        if any(mark in e.toString() for e in _each(node.expressions()) for mark in marks):
            return True
    return False


def cell_text(col: str, kind: T.DataType) -> Column:
    """A result cell as text, numbers in plain notation without trailing decimal zeros."""
    text = F.col(col).cast("string")
    if not isinstance(kind, T.NumericType):
        return text
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        text = F.coalesce(text.try_cast("decimal(38,18)").cast("string"), text)
    return F.regexp_replace(text, r"\.0+$|(\.\d*[1-9])0+$", "$1")


def numbered_cells(result: DataFrame) -> DataFrame:
    """(at, cells): each row's cells as text; `at` rises in the order of the rows."""
    plain = result.toDF(*[f"c{i}" for i in range(len(result.columns))])
    cells = F.array(*[cell_text(f.name, f.dataType) for f in plain.schema.fields])
    return plain.select(F.monotonically_increasing_id().alias("at"), cells.alias("cells"))


def answer_rows(spark: SparkSession, out: str) -> DataFrame:
    """(number, row_no, cells) of all statements that `run_statements` answered under `out`."""
    try:
        rows = spark.read.schema("at long, cells array<string>, number int").parquet(out)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "number int, row_no long, cells array<string>")
    # `at` holds the partition that wrote the row, and below it the row's place there.
    rows = rows.withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("number", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "number", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    place = F.col("at") - F.shiftleft("part", 33)
    return rows.join(offsets, ["number", "part"]).select("number", (F.col("offset") + place + 1).alias("row_no"), "cells")


def statement_results(outcome: DataFrame, rows: DataFrame) -> DataFrame:
    """Every statement with its verdict and result rows; one row without cells where it has none."""
    answered = F.col("number").isNotNull()
    verdict = F.when(answered, F.lit("answered")).when(F.col("verdict") == "accepted", F.lit("failed")).otherwise(F.col("verdict"))
    return outcome.withColumn("verdict", verdict).join(rows, "number", "left").select(
        F.col("sql").alias("statement"), "verdict", "row_no", F.col("columns").alias("column_names"), "cells", "error"
    )
