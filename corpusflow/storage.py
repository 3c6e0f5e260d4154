"""Where jobs keep tables they write, and how they read input tables.

Stored tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` so every executor can reach them and a lost executor
never takes a table with it.  Each run writes into a fresh sub-folder, so no
job ever deletes earlier output.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir``.

    Local sessions without the setting get a fresh folder under the system
    temporary directory (there the machine is the cluster); other sessions must
    configure it.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:  # the key is unknown to this session
            base = None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="corpusflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def local_path(path: str) -> str:
    """A ``file:`` URI or plain path as a path Python's ``os`` functions accept."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of table ``name``."""
    return os.path.join(shared_dir(spark), "corpusflow", name, "run-" + uuid.uuid4().hex)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """Read Parquet table ``name`` from a folder holding ``<name>.parquet``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Returning the re-read table cuts the lineage: later steps start from the
    stored files instead of recomputing the plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


#: Rows that a Python worker gets at once while large values are handled: enough for speed, little beside the worker itself.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside hand their rows to Python workers a few MB at a time.

    Rows with whole pages or books otherwise fill much larger batches, of which every
    worker holds several.  The session's own limit holds again afterwards.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by the Python workers that run its UDFs.

    Local sessions get the package folder on the workers' ``PYTHONPATH``;
    cluster sessions get a zip of the package in the shared folder, added with
    ``addPyFile`` once per session.  Deployments that install the package on
    every node need neither, and nothing changes for them.
    """
    import corpusflow

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    root = os.path.dirname(os.path.dirname(os.path.abspath(corpusflow.__file__)))
    if sc.master.startswith("local"):
        paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
        if root not in paths:
            sc.environment["PYTHONPATH"] = os.pathsep.join([root] + paths)
        return
    if getattr(sc, "_corpusflow_shipped", False):
        return
    import shutil

    zip_base = os.path.join(local_path(shared_dir(spark)), "corpusflow-py", uuid.uuid4().hex, "corpusflow")
    os.makedirs(os.path.dirname(zip_base), exist_ok=True)
    archive = shutil.make_archive(zip_base, "zip", root, "corpusflow")
    sc.addPyFile(archive)
    sc._corpusflow_shipped = True
