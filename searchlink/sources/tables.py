"""Reading input tables and writing run-labelled results.

Inputs are Parquet tables, one folder or file per table under a base directory. Results and
timing rows are appended under a path partitioned by run labels (job, day, version, ...), so
a rerun adds a partition instead of overwriting an earlier one, and readers prune partitions
by label.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "0.3.3"
WORK_DIR_CONF = "spark.searchlink.workDir"
#: Stored bytes of text that one task analyses. Tokens take about a hundred times as much memory while they are grouped.
TASK_TEXT_BYTES = 3 << 20


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``name.parquet`` file or folder)."""
    single = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(single):
        return single
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table. Column pruning and filters reach the scan through Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def text_partitions(spark: SparkSession, base_dir: str, name: str) -> int:
    """Partitions for analysing the texts of a table, so that a task's share doesn't grow with the table.

    Adaptive execution would merge shuffled texts by their own size, which is small beside that of their tokens."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    stored_bytes = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return max(-(-stored_bytes // TASK_TEXT_BYTES), spark.sparkContext.defaultParallelism)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints named by ``spark.checkpoint.dir``.

    In local mode, when no folder is configured, a fresh folder under the system temporary
    directory is created and registered; on a cluster the setting is required.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="searchlink-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, run-specific folder for a job's saved tables.

    Placed under ``spark.searchlink.workDir`` when set, else next to the checkpoints.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = os.path.join(checkpoint_dir(spark).replace("file:", "", 1), "work")
    return os.path.join(base, f"{job}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back, so that several branches of a plan,
    and retries after a lost executor, read the table instead of computing it again."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    for k, v in labels.items():
        df = df.withColumn(k, F.lit(v).cast("string"))
    return df


def append_run(df: DataFrame, path: str, labels: Mapping[str, str]) -> None:
    """Append ``df`` under ``path`` partitioned by the run ``labels``; never overwrites."""
    with_labels(df, labels).write.mode("append").partitionBy(*labels.keys()).parquet(path)


def read_runs(spark: SparkSession, path: str, labels=("job", "day", "version")) -> DataFrame:
    """Read a run-labelled folder back; labels stay strings (partition values such as a day
    would otherwise be inferred as dates)."""
    df = spark.read.parquet(path)
    for c in labels:
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("string"))
    return df


def run_day(day: str | None = None) -> str:
    return day or time.strftime("%Y-%m-%d", time.gmtime())


@dataclass
class Stopwatch:
    """Elapsed wall time of a job, recorded as a timing row."""

    started_ms: int = field(default_factory=lambda: int(time.time() * 1000))

    def elapsed_ms(self) -> int:
        return int(time.time() * 1000) - self.started_ms


def append_timing(
    spark: SparkSession,
    path: str,
    job: str,
    elapsed_ms: int,
    day: str,
    version: str = VERSION,
    search_type: str | None = None,
) -> None:
    """Append one elapsed-time row for ``job`` under ``path``, labelled by job and day."""
    end_ms = int(time.time() * 1000)
    row = spark.createDataFrame(
        [(search_type, int(elapsed_ms), end_ms - int(elapsed_ms), end_ms, version)],
        "searchType string, elapsedTime long, start long, end long, version string",
    )
    append_run(row, path, {"job": job, "day": day})
