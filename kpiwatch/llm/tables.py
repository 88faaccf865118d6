"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kpiwatch.session import new_run_dir


def save(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs
    only its own tasks, and nothing upstream runs twice.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
