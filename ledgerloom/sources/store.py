"""Where jobs keep the tables they write: the cluster's shared checkpoint folder.

Written tables and checkpoints must live on storage every executor sees.
The session's ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
directory) names it. Only a local-mode session without one gets a private
scratch folder, so a job never writes to a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's tables under the shared folder (a fresh run id if none is given)."""
    return f"{shared_dir(spark)}/ledgerloom/{name}/{run_id or uuid.uuid4().hex}"


def materialize(df):
    """Checkpoint ``df`` into the shared folder and return it with its lineage cut.

    Used where a result is read several times downstream (a quarantine list,
    generated sheets), so its plan runs once instead of once per use.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern on any storage Spark can reach."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or []]


def _write_number(path: str) -> int:
    return int(path.split("/write=")[-1].split("/")[0])


def finished_writes(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the finished writes of a table, oldest first.

    A table that is updated is a folder of numbered writes. Spark marks a write
    only when all its files are in place, and a later write never touches an
    earlier one, so a job that stops half way leaves the table as it was.
    """
    return sorted(_write_number(path) for path in _found(spark, f"{table}/write=*/_SUCCESS"))


def new_write(spark: SparkSession, table: str) -> str:
    """The folder for the next write, after all earlier ones, finished or not."""
    return f"{table}/write={max(map(_write_number, _found(spark, f'{table}/write=*')), default=0) + 1}"


def newest_parts(spark: SparkSession, table: str, column: str) -> dict[int, str]:
    """The folder of each value of the integer partition ``column``, from the last finished write that has it."""
    finished = set(finished_writes(spark, table))
    parts = sorted(_found(spark, f"{table}/write=*/{column}=*"), key=_write_number)
    return {int(path.rsplit("=", 1)[1]): path for path in parts if _write_number(path) in finished}


def finished_batches(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """The folder that each stream batch, or each ``before`` one, finished last under ``table``/batch=N, by batch."""
    found = {}
    for path in sorted(_found(spark, f"{table}/batch=*/write=*/_SUCCESS"), key=_write_number):
        found[int(path.split("/batch=")[-1].split("/")[0])] = path.removesuffix("/_SUCCESS")
    return [found[batch] for batch in sorted(found) if before is None or batch < before]
