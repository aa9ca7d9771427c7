"""Files by the paths that Spark lists: on the driver through Hadoop, and inside tasks."""

from __future__ import annotations

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# What Hadoop and Arrow call the same kind of store.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its own kind of object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def open_file(path: str) -> NativeFile:
    """A file open for reading at any place: on a shared mount, or in a store that Arrow knows (HDFS, S3, GCS)."""
    scheme, found, rest = path.partition("://")
    if not found or scheme == "file":
        return fs.LocalFileSystem().open_input_file(rest if found else path.removeprefix("file:"))
    host, _, name = rest.partition("/")
    system, root = fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}://{host}/")
    return system.open_input_file(f"{root.rstrip('/')}/{name}")
