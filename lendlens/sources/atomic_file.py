"""Small files that are replaced as a whole.

A reader finds the old text or the new one, never a part of either. Stored
tables that consist of several folders name them in such a file, so one rename
switches all of them together.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write the text next to the file, then rename it over the file in one step."""
    target, system = _path(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    written, _ = _path(spark, f"{target.getParent()}/_{uuid.uuid4().hex}")
    out = system.create(written)
    out.write(bytearray(text.encode()))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    context = hadoop.FileContext.getFileContext(system.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(written, target, overwrite)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The file's text, or None if there is no such file."""
    file, system = _path(spark, path)
    if not system.exists(file):
        return None
    stream = system.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    folder, system = _path(spark, path)
    system.delete(folder, True)


def replace_state(spark: SparkSession, path: str, state: dict) -> None:
    replace_text(spark, path, json.dumps(state))


def read_state(spark: SparkSession, path: str) -> dict | None:
    text = read_text(spark, path)
    return None if text is None else json.loads(text)
