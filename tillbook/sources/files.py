"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _locate(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, name: str) -> bool:
    """Return whether a file or directory exists at this exact path."""
    file_system, path = _locate(spark, name)
    return file_system.exists(path)


def touch(spark: SparkSession, name: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = _locate(spark, name)
    file_system.create(path, False).close()


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    (file_system, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def write_partitioned(df: DataFrame, path: str, column: str, n_values: int) -> None:
    """Write Parquet partitioned by a low-cardinality ``column``, using concurrent writers to avoid a sort.

    This is a session-level setting, so the write runs in a copy of the session to avoid affecting other threads.
    """
    write_session = df.sparkSession.newSession()
    settings = dict(
        df.sparkSession.conf.getAll.items() - write_session.conf.getAll.items()
    ) | {
        # Spark falls back to sorting as soon as this many files are open.
        "spark.sql.maxConcurrentOutputFileWriters": n_values + 1,
        # Otherwise every new session would start its own Python workers.
        "spark.sql.artifact.isolation.enabled": False,
    }
    for name, value in settings.items():
        write_session.conf.set(name, value)
    # A union runs in the session of its left operand.
    write_session.createDataFrame([], df.schema).limit(0).union(df).write.partitionBy(
        column
    ).parquet(path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
