"""Tables that jobs write between their steps, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from commentlens.session import output_path

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that Python workers get at once.  Texts are long, so the usual 10,000 would take too much memory.
TEXT_ROWS = 1_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under this run's shared folder and read it back.

    This cuts the lineage: losing an executor later repeats only tasks that
    read the table.
    """
    spark = df.sparkSession
    path, rows = output_path(spark, name), spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, min(int(rows), TEXT_ROWS) if int(rows) > 0 else TEXT_ROWS)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, rows)
    return spark.read.schema(df.schema).parquet(path)
