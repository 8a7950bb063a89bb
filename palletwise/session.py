"""Session settings and shared working folders used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Timestamps in the tables are UTC instants, and
# calendar arithmetic (months, days) must not depend on the caller's zone.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "palletwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    On a cluster, pass the cluster's master and leave the partition settings to
    the deployment; locally, shuffle partitions default to the core count.
    """
    builder = SparkSession.builder.master(master).appName(app)
    settings = {**JOB_CONF, "spark.ui.enabled": "false", **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()
# Set to "false" where the package is installed on every executor.
SHIP_CONF = "spark.palletwise.shipPackage"


def ship_package(spark: SparkSession, package: str | None = None) -> None:
    """Make a package (this one by default) importable by the session's Python workers.

    Pandas UDFs are unpickled on executors, which need the package. Where it
    is not installed there, the driver's copy is zipped once and shipped with
    `addPyFile`, Spark's own file distribution. Setting
    `spark.palletwise.shipPackage=false` turns this off.
    """
    if spark.conf.get(SHIP_CONF, "true").lower() == "false":
        return
    sc = spark.sparkContext
    package = package or os.path.dirname(os.path.abspath(__file__))
    key = f"{sc.applicationId}:{package}"
    if key in _SHIPPED:
        return
    folder = tempfile.mkdtemp(prefix="pyfiles-")
    archive = os.path.join(folder, f"{os.path.basename(package)}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job output: the checkpoint dir, else the warehouse dir."""
    root = spark.sparkContext.getCheckpointDir() if spark.sparkContext else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder, unique to this run of `job`, under the shared root."""
    return f"{shared_root(spark)}/palletwise/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once and return it read back, cutting its lineage.

    Uses a reliable checkpoint when the session has a checkpoint dir, else a
    table in a fresh folder under the shared root. Later reads see exactly
    the rows written, even if the plan that made them is not deterministic.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = workspace(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
