"""Writing outputs: versioned tables, JSON lines and message records.

A *versioned folder* holds complete versions of one or more tables.  A version is written
into a folder of its own and then named by a marker file, ``_committed/version-<n>``, which
is created once and never changed.  A reader takes the newest marker and so sees either all
of a version or nothing of it.  Whoever writes a version again, as a retried micro-batch
does, finds the marker and leaves everything as it is; an attempt that was interrupted has
no marker and is never read.

A version may add to earlier ones instead of repeating them: its marker then names their
folders too, oldest first.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_committed"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its own type."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, marker_dir = file_system(spark, f"{table_dir}/{MARKERS}")
    if not fs.exists(marker_dir):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(marker_dir)]
    return sorted(int(name[len("version-"):]) for name in names if name.startswith("version-"))


def is_committed(spark: SparkSession, table_dir: str, version: int) -> bool:
    fs, marker = file_system(spark, _marker(table_dir, version))
    return fs.exists(marker)


def _marker(table_dir: str, version: int) -> str:
    return f"{table_dir}/{MARKERS}/version-{version:012d}"


def new_attempt(table_dir: str, version: int) -> str:
    """A fresh folder in which to write a version before it is committed."""
    return f"{table_dir}/version-{version:012d}-{uuid.uuid4().hex}"


def commit_version(spark: SparkSession, table_dir: str, version: int, folders: list[str]) -> None:
    """Name the folders that make up a version; a version that is committed already stays."""
    fs, marker = file_system(spark, _marker(table_dir, version))
    _, draft = file_system(spark, f"{table_dir}/{MARKERS}/_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray("\n".join(f.rsplit("/", 1)[1] for f in folders).encode()))
    out.close()
    if not fs.exists(marker):
        fs.rename(draft, marker)


def version_folders(spark: SparkSession, table_dir: str, version: int) -> list[str]:
    """The folders of a committed version, oldest first."""
    fs, marker = file_system(spark, _marker(table_dir, version))
    stream = fs.open(marker)
    names = bytes(stream.readAllBytes()).decode().split("\n")
    stream.close()
    return [f"{table_dir}/{name}" for name in names]


def write_version(df: DataFrame, table_dir: str, version: int | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` as a complete version, by default the next one, of a one-table folder."""
    write_together({"": df}, table_dir, version, fmt)


def write_together(tables: dict[str, DataFrame], table_dir: str, version: int | None = None,
                   fmt: str = "parquet") -> None:
    """Write several tables, each under its name, as one version that appears all at once."""
    spark = next(iter(tables.values())).sparkSession
    existing = committed_versions(spark, table_dir)
    if version is None:
        version = existing[-1] + 1 if existing else 0
    if version in existing:
        return
    folder = new_attempt(table_dir, version)
    for name, df in tables.items():
        df.write.format(fmt).save(f"{folder}/{name}".rstrip("/"))
    commit_version(spark, table_dir, version, [folder])


def write_with_parts(df: DataFrame, name: str, parts: dict[str, Callable[[DataFrame], DataFrame]], table_dir: str) -> None:
    """Write ``df`` and tables made from it as the next version; ``df`` itself is computed once."""
    spark = df.sparkSession
    version = (committed_versions(spark, table_dir) or [-1])[-1] + 1
    folder = new_attempt(table_dir, version)
    whole = stored(df, f"{folder}/{name}")
    for part, made_from in parts.items():
        made_from(whole).write.parquet(f"{folder}/{part}")
    commit_version(spark, table_dir, version, [folder])


def write_for_lookup(df: DataFrame, keys: list[str], path: str) -> None:
    """Write a table in which a row is found by its keys without reading much else.

    Rows are ordered by the keys over all files, so the value ranges that Parquet keeps of files,
    row groups and pages rule out nearly everything but the row's own page.
    """
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)


def read_latest(spark: SparkSession, table_dir: str, name: str = "", fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table of the newest committed version."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load([f"{f}/{name}".rstrip("/") for f in version_folders(spark, table_dir, versions[-1])])


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and read it back, so that later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, path: str, column: str = "document") -> None:
    """Write one JSON document per line (the column holds the JSON text)."""
    df.select(column).write.mode("overwrite").text(path)
