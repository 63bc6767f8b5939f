"""Intermediate tables of a job, written once to the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.store import job_dir


def written(df: DataFrame, name: str, path: str | None = None, compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared store (or to ``path``) and read it back.

    Later steps start from the files, so a lost executor costs only its own tasks.
    Spark reads many rows of a file at once, so very large rows need files of few (``rows_per_file``).
    """
    path = path or job_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have the files of finished steps deleted before a large one starts.

    Spark deletes the files of a shuffle when the driver's JVM drops the plan it
    belongs to, which on a quiet driver can be long after its last use.
    """
    gc.collect()
    spark._jvm.System.gc()


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
