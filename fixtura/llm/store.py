"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fixtura.sources.warehouse import new_run_id, shared_work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later reads don't run the plan of ``df`` again, and a lost executor loses
    nothing that was written.
    """
    path = f"{shared_work_dir(df.sparkSession).rstrip('/')}/corpus-{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
