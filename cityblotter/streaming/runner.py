"""Run a streaming query to completion into an idempotent, batch-partitioned output table.

Each micro-batch is written to ``<table>/batch_id=<n>`` with overwrite, so a batch replayed after a restart
from the checkpoint replaces its own output instead of adding rows twice. Readers resolve the final state
from the batch log (latest batch per key for update-mode aggregations, all rows for append-mode output).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def run_to_batch_log(stream: DataFrame, table_path: str, checkpoint: str, output_mode: str = "append") -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_batch_log(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """All rows of a batch log (``batch_id`` included); empty when no batch produced output."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row from the latest batch for every key (the final value of an update-mode aggregation)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")
