"""Read and write small JSON documents on any file system that Spark can write to.

Spark's JSON writer produces a directory of part files. Reports and commit records must be single files
written atomically, so this module uses the Hadoop file system API.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def write_json(
    spark: SparkSession, path: str, document: Mapping[str, Any], replace: bool = True
) -> None:
    """Write strict, unescaped UTF-8 JSON to a hidden temporary file, then rename it to ``path``.

    JSON has no NaN or infinity, so those are written as the strings ``NaN``, ``Infinity`` and
    ``-Infinity``. Raises if ``path`` already exists and ``replace`` is false.
    """
    text = json.dumps(
        _encode_non_finite(document),
        ensure_ascii=False,
        allow_nan=False,
        indent=2,
        default=str,
    )
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target = _resolve_path(spark, path)
    temp_path = hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    try:
        stream = file_system.create(temp_path)
        try:
            stream.write(f"{text}\n".encode())
        finally:
            stream.close()
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = (
            hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
        )
        hadoop.FileContext.getFileContext(target.toUri(), file_system.getConf()).rename(
            temp_path, target, options
        )
    except BaseException:
        file_system.delete(temp_path, False)
        raise


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read one JSON document."""
    file_system, target = _resolve_path(spark, path)
    stream = file_system.open(target)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, target = _resolve_path(spark, path)
    return file_system.exists(target)


def get_path_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the qualified path, size and modification time of a file or directory, for change detection."""
    file_system, target = _resolve_path(spark, path)
    return {
        "path": target.toString(),
        "bytes": file_system.getContentSummary(target).getLength(),
        "modified_ms": file_system.getFileStatus(target).getModificationTime(),
    }


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    target = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(target)


def _encode_non_finite(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _encode_non_finite(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_encode_non_finite(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value
