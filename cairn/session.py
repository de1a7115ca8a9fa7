"""Session helpers: shared checkpoint folder and per-run scratch folders.

Jobs that cut lineage or write intermediate tables use the folder named by
``spark.checkpoint.dir``. On a cluster that folder is shared storage, so a
lost executor never loses a checkpointed table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder if
    one was set directly) and registers it with the SparkContext so that
    ``DataFrame.checkpoint`` works. A cluster session must name a shared
    folder; only a local-mode session without one gets a fresh folder of
    its own.
    """
    import tempfile

    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not conf:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder "
                    "(for example an object-store or HDFS path)")
            conf = tempfile.mkdtemp(prefix="cairn-checkpoint-")
        sc.setCheckpointDir(conf)
        current = sc.getCheckpointDir()
    return conf or current


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cairn-{name}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers.

    Operators that run Python on executors (pandas UDFs) call this. It zips
    the package once per application and adds it with ``addPyFile``, which
    distributes it to every executor. Deployments that install the package
    on executors lose nothing by it.
    """
    import os
    import tempfile
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg)
    target = os.path.join(tempfile.mkdtemp(prefix="cairn-pkg-"), "cairn.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread(df, *cols):
    """Hash-partition a small, CPU-heavy table over all cores.

    Aggregated rows (one per group or pair) are few and adaptive execution
    packs them into one partition; when each row then runs an expensive
    function (a quadrature, a model fit) they are spread out again.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *cols) if cols else df.repartition(n)


def fixed_layout(df, rows: int):
    """Deal ``rows`` rows out by a hash of their values and sort them within each partition.

    Learners that draw bootstrap samples partition by partition then build
    the same model from the same rows, however the input was split and
    whatever the number of cores. The number of partitions grows with the
    square root of the rows: a tree level is one task per partition, so few
    rows must not be spread thin, and a billion rows still make partitions
    of under a million.
    """
    from math import isqrt

    from pyspark.sql import functions as F

    row = F.xxhash64(*df.columns)
    return df.repartition(isqrt(rows) // 30 + 1, row).sortWithinPartitions(row, *df.columns)
