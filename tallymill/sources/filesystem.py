"""File operations built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, address: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(address)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def get_total_bytes(spark: SparkSession, address: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    hadoop_fs, path = _resolve_hadoop_path(spark, address)
    return hadoop_fs.getContentSummary(path).getLength()


def is_folder(spark: SparkSession, address: str) -> bool:
    """Return whether the path exists and is a folder."""
    hadoop_fs, path = _resolve_hadoop_path(spark, address)
    return hadoop_fs.isDirectory(path)


def resolve_uri(spark: SparkSession, address: str) -> str:
    """Return the fully qualified, percent-encoded URI that Spark resolves the path to."""
    hadoop_fs, path = _resolve_hadoop_path(spark, address)
    return hadoop_fs.makeQualified(path).toUri().toASCIIString()


def resolve_arrow_path(spark: SparkSession, address: str) -> tuple[fs.FileSystem, str]:
    """Return an Arrow filesystem and path for use on executors. Raises if Arrow cannot open the filesystem."""
    return fs.FileSystem.from_uri(
        resolve_uri(spark, address).replace("s3a://", "s3://", 1)
    )


def touch(spark: SparkSession, address: str) -> None:
    """Create an empty file."""
    hadoop_fs, path = _resolve_hadoop_path(spark, address)
    hadoop_fs.create(path).close()


def list_subfolders_with_marker(
    spark: SparkSession, folder: str, marker: str
) -> list[str]:
    """Return the sorted names of the subfolders that contain a file named ``marker``."""
    hadoop_fs, pattern = _resolve_hadoop_path(spark, f"{folder}/*/{marker}")
    # Join all matches into one string in the JVM to avoid several Py4J calls per match.
    matches = spark._jvm.java.lang.String.join(
        "\0", _statuses_to_paths(spark, hadoop_fs.globStatus(pattern))
    )
    return sorted(
        marker_path.split("/")[-2] for marker_path in matches.split("\0") if marker_path
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each direct child of the folder. The listing stays in the JVM, as for any file scan."""
    hadoop_fs, path = _resolve_hadoop_path(spark, folder)
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing = spark._jsparkSession.createDataset(
        _statuses_to_paths(spark, hadoop_fs.listStatus(path)), string_encoder
    )
    return DataFrame(listing.toDF(), spark).toDF("path")


def _statuses_to_paths(spark: SparkSession, statuses):
    """Convert a Hadoop ``FileStatus`` array to a Java list of path strings."""
    jvm = spark._jvm
    guava = spark._jvm.com.google.common
    paths = jvm.scala.Predef.genericWrapArray(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    paths = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(paths)
    return jvm.java.util.ArrayList(
        guava.collect.Collections2.transform(
            paths, guava.base.Functions.toStringFunction()
        )
    )


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` on success, or ``folder`` itself if it does not exist yet.

    Existing output stays in place until the write completes. It is then backed up in the sibling ``_replaced`` folder,
    so neither a failed rerun nor a wrong path causes data loss.
    """
    hadoop_fs, path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(path):
        yield folder
        return
    backup_dir = f"{hadoop_fs.makeQualified(path).getParent().toString()}/_replaced/{uuid.uuid4().hex}"
    yield f"{backup_dir}/_incoming"
    for source, target in (
        (folder, f"{backup_dir}/{path.getName()}"),
        (f"{backup_dir}/_incoming", folder),
    ):
        if not hadoop_fs.rename(
            _resolve_hadoop_path(spark, source)[1],
            _resolve_hadoop_path(spark, target)[1],
        ):
            raise OSError(f"Could not move {source} to {target}.")
