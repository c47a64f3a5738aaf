"""Intermediate tables in the shared work folder.

A staged table is computed once, survives the loss of any executor and cuts the lineage of iterative jobs. Each
one gets a folder of its own, so concurrent jobs never meet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from localpulse.session import work_root


class Staged:
    """A written intermediate table: ``df`` reads it, ``drop`` removes the folder this object made."""

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        self._path = f"{work_root(self._spark)}/stage-{label}-{uuid.uuid4().hex}"
        df.write.parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        """Removes the table; only for tables that no later result still reads."""
        delete_folder(self._spark, self._path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back."""
    return Staged(df, label).df


def delete_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling job made itself, through the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path exists, asked of the file system that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)
