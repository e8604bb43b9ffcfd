"""Directory listing and small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", location)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return sorted entry names matching ``pattern``, or an empty list if the folder is missing."""
    file_system, path = hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    entries = file_system.globStatus(path) or []
    return sorted(entries[index].getPath().getName() for index in range(len(entries)))


def read_note(spark: SparkSession, location: str) -> Any:
    """Read a JSON value written by ``write_note``, or return None if the file does not exist."""
    file_system, path = hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, value: Any) -> None:
    """Atomically write a small value as JSON, so readers never see a partial file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, path = hadoop_path(spark, location)
    temp_path = path.suffix(".draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, path, options)
