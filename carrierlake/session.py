"""Session settings and the shared work folder.

Jobs that store tables or cut lineage write below the folder that the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder is shared storage
that every executor can reach, so a lost executor never takes stored state with
it. Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "carrierlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    ANSI mode stays on (bad casts must be written as ``try_*``), time is UTC,
    adaptive execution coalesces small shuffles and splits skewed joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               # Small inputs still split over all cores; large files keep
               # the 128 MB split size.
               .config("spark.sql.files.openCostInBytes", str(1 << 20))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir``. When the setting is absent and the
    session runs in local mode, a fresh temporary folder is created and set;
    on a cluster an absent setting is an error, since executors cannot share a
    machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage reachable by all executors")
    root = tempfile.mkdtemp(prefix="carrierlake-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def local_form(path: str) -> str:
    """'file:/x' and 'file:///x' as '/x'; other URIs unchanged."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return "/" + rest.lstrip("/")
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the checkpoint folder."""
    root = local_form(checkpoint_root(spark))
    path = f"{root}/carrierlake/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a small table to the work folder and return it as read from there, so that
    Spark knows its size when it plans a join."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs that run Python inside tasks (archive, fetch, document and ZIP
    work) call this first. The package is zipped into the work folder and
    handed to ``SparkContext.addPyFile``, which distributes it to every
    executor. Clusters that install the package on executors lose nothing.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import carrierlake
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(carrierlake.__file__))
    target = work_dir(spark, "pyfiles")
    if "://" in target:
        # addPyFile ships the archive from the driver to every executor, so
        # only the driver reads this folder.
        target = tempfile.mkdtemp(prefix="carrierlake-pyfiles-")
    archive = os.path.join(target, "carrierlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
