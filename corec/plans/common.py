"""Shared steps of the jobs: where a run writes, and storing a stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corec.operators.ranking import first_line_per_item
from corec.session import new_run_dir
from corec.sources.layouts import parse_model_lines
from corec.sources.sinks import delete_folder, write_table


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The folder a run writes to: the one given, or a fresh one in the shared folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def stage(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Store a stage as Parquet and continue from the stored copy.

    The write runs the stage once; later stages read the stored rows instead of
    recomputing the lineage, and a lost executor costs only a re-read.
    """
    write_table(df, path, partition_by=partition_by)
    # The schema is known, so the read needs no footer inference; partition columns
    # come back last, as Spark discovers them.
    columns = [f for f in df.schema.fields if f.name != partition_by]
    columns += [f for f in df.schema.fields if f.name == partition_by]
    return spark.read.schema(StructType(columns)).parquet(path)


class Stages:
    """Stores the steps of one run as Parquet under a fresh folder that all executors share.

    Continuing from a stored step cuts the lineage, so a lost executor costs a re-read,
    and it tells the planner the true size of the step before it plans a join.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.count = spark, new_run_dir(spark, job), 0
        self.paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:03d}"
        stored = stage(self.spark, df, path)
        self.paths[stored] = path
        return stored

    def remove(self, *steps: DataFrame) -> None:
        """Delete the files of steps that this run stored and that nothing will read again."""
        for step in steps:
            delete_folder(self.spark, self.paths.pop(step))


def stored_model(model_text: DataFrame) -> DataFrame:
    """(item, neighbors) from neighbor-list lines as scanned; a title heading several
    lines takes the line first in text order."""
    return first_line_per_item(parse_model_lines(model_text.withColumn("line_order", F.col("value"))))
