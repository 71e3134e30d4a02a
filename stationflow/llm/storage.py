"""Intermediate tables, and Arrow batches for the Python steps.

A step that several others read is written once as Parquet into a new folder
under the session's shared folder. It survives lost executors, cuts the
lineage, and tells the planner its true size, so small tables are broadcast
and large ones shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationflow.session import run_dir, ship_package

#: Rows and bytes that a Python worker gets at once.
BATCH_ROWS = 250
BATCH_BYTES = 16 << 20


class Workspace:
    """A new folder of intermediate tables for one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return the written table."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Remove a table that this workspace wrote and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``step`` to each Arrow batch of ``df`` on the executors.

    The batch limits are session settings, which Spark reads when the result
    is computed.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := step(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)
