"""Single files and folders through the Hadoop file system of their path.

The same settings apply as for tables, such as the ``fs.s3a`` endpoint and
credentials. These calls handle names and small texts; data is left to Spark's
readers and writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = located(spark, path)
    return bool(fs.exists(at))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a file rather than a folder."""
    fs, at = located(spark, path)
    return bool(fs.exists(at) and fs.getFileStatus(at).isFile())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as file listings show it."""
    fs, at = located(spark, path)
    return fs.makeQualified(at).toString()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in ``folder``; none if it doesn't exist."""
    fs, at = located(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(at)] if fs.exists(at) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, at = located(spark, path)
    fs.mkdirs(at)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, at = located(spark, source)
    if path_exists(spark, target) or not fs.rename(at, located(spark, target)[1]):
        raise FileExistsError(f"{source} can't be moved to {target}")


def hand_over(spark: SparkSession, source: str, target: str, prefix: str, modified: int) -> None:
    """Move the files in folder ``source``, which the calling job made itself, to folder
    ``target``, named with ``prefix`` and dated ``modified`` (milliseconds since 1970)."""
    fs, at = located(spark, source)
    for path in [status.getPath() for status in fs.listStatus(at)] if fs.exists(at) else []:
        fs.setTimes(path, modified, -1)
        if not fs.rename(path, located(spark, f"{target}/{prefix}{path.getName()}")[1]):
            raise FileExistsError(f"{path.toString()} can't be moved to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the calling job made itself."""
    fs, at = located(spark, path)
    fs.delete(at, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it exists."""
    fs, at = located(spark, path)
    stream = fs.create(at, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, at = located(spark, path)
    stream = fs.open(at)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def file_listing(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """(path, size_bytes, modified_at) of every file under ``root``, recursively;
    contents aren't read. Hidden files and markers are left out."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
