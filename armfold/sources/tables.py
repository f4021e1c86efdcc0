"""Read the input tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armfold import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal a scanned log out to the number of partitions set as ``spark.armfold.logPartitions``.

    A log in many splits needs no such setting and is read as it lies.  One that comes as a
    single small file would leave the decoding of every row to one core without it.
    """
    partitions = df.sparkSession.conf.get("spark.armfold.logPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
