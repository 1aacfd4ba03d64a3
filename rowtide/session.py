"""Session settings and shared storage locations.

Every job runs with the session time zone at UTC (hour folders, hour windows
and ISO stamps are UTC) and with JSON objects that repeat a key keeping the last
value, as Python's decoder does. Jobs that write intermediate data put it under
the cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


# Archives by application; each folder goes when the process ends.
_SHIPPED: dict[str, tempfile.TemporaryDirectory] = {}


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by the Python workers (once per context).

    Arrow UDFs refer to functions of this package by name, so the workers must
    be able to import it; the package is zipped and added to the context.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.TemporaryDirectory(prefix="rowtide-pkg-")
    archive = os.path.join(folder.name, "rowtide.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(archive)
    _SHIPPED[app] = folder


def configure(spark: SparkSession) -> SparkSession:
    for k, v in SESSION_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    ship_package(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session, whose executors share this machine's disk, may leave
    both unset; it gets a private folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="rowtide-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    path = f"{shared_root(spark)}/rowtide/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written below the shared folder and read back.

    Later steps then start from files that every executor can read: a lost
    executor costs only its running tasks, and rows numbered or sampled while
    writing never change.
    """
    spark = configure(df.sparkSession)
    path = f"{run_folder(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
