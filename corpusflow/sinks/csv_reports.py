"""``term,date,count`` CSV reports, one complete file set per run.

Each run writes a new folder ``run-<utc time>-<id>`` under the report folder,
then records the run in ``commits/``.  The commit is written only after the CSV
job has committed, so readers, which take the newest committed run, never see
a partial report; each rewrite replaces the previous one atomically without
deleting it.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_COLUMNS = ["term", "date", "count"]


def write_counts_csv(df: DataFrame, report_dir: str) -> str:
    """Write ``term,date,count`` rows ordered by term, then date descending.

    Returns the folder of this run.  The rows are small summaries (terms times
    days), so they are sorted into one file.
    """
    spark = df.sparkSession
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    run_name = f"run-{stamp}-{uuid.uuid4().hex[:8]}"
    run_dir = os.path.join(report_dir, run_name)
    (
        df.select(
            F.col("term"), F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("count")
        )
        .orderBy(F.asc("term"), F.desc("date"))
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .csv(run_dir)
    )
    commit = spark.createDataFrame([(run_name,)], "run string")
    commit.coalesce(1).write.mode("errorifexists").json(os.path.join(report_dir, "commits", run_name))
    return run_dir


def latest_run(spark: SparkSession, report_dir: str) -> str | None:
    """The newest committed run folder of a report, or None."""
    try:
        commits = spark.read.schema("run string").json(os.path.join(report_dir, "commits", "run-*"))
        row = commits.agg(F.max("run").alias("run")).first()
    except AnalysisException:
        return None
    return os.path.join(report_dir, row["run"]) if row and row["run"] else None


def read_counts_csv(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the newest complete run of a ``term,date,count`` report."""
    run = latest_run(spark, report_dir)
    if run is None:
        raise FileNotFoundError(f"no complete report under {report_dir}")
    return spark.read.schema("term string, date date, count bigint").option("header", True).csv(run)
