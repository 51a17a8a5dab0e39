"""Tables stored in parts, of which a writer replaces some and readers see all or nothing.

A part is a week of a report or a range of keys. Its rows lie in a folder that is
never changed once written. Numbered manifests say which folder holds which part;
readers follow the newest. A writer stores new folders first and then
publishes the next manifest by creating its file, which fails if another writer
was faster. That writer then starts from the newer manifest, unless both touched
the same part. A failed attempt leaves folders that no manifest names.

Storage must refuse to create a file that exists, as HDFS and most object stores do.
"""

from __future__ import annotations

import json
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsornet.sources.versioned import _fs

_MANIFEST = re.compile(r"^(\d+)\.json$")
_PART_FOLDER = re.compile(r"^stored_part=(-?\d+)$")


class ConflictError(RuntimeError):
    """Another writer has replaced the same part in the meantime."""


def key_range(column: str, width: int) -> Column:
    """The part of a table split into ranges of ``width`` consecutive keys."""
    return F.floor(F.col(column) / width).cast("long")


def _numbers(spark: SparkSession, table: str) -> list[int]:
    fs, folder = _fs(spark, f"{table}/manifests")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted((int(m[1]) for m in map(_MANIFEST.match, names) if m), reverse=True)


def current_parts(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of every part, from the newest manifest; empty for a new table."""
    for number in _numbers(spark, table):
        fs, path = _fs(spark, f"{table}/manifests/{number:010d}.json")
        stream = fs.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if text.endswith("\n"):  # otherwise its writer has not finished, or never will
            return {int(part): folder for part, folder in json.loads(text).items()}
    return {}


def read_parts(spark: SparkSession, table: str, schema, parts=None, manifest: dict[int, str] | None = None) -> DataFrame:
    """The table's rows, or those of some ``parts``, as of one manifest (the newest by default)."""
    known = current_parts(spark, table) if manifest is None else manifest
    folders = [folder for part, folder in known.items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_parts(df: DataFrame, part: Column, table: str, parts, manifest: dict[int, str] | None = None) -> None:
    """Make ``df`` the whole content of ``parts``; a part without rows is gone afterwards.

    ``part`` gives each row's part. ``manifest`` is what the new rows were
    derived from, if they were; :class:`ConflictError` is raised when one of
    the ``parts`` has changed since.
    """
    spark = df.sparkSession
    folder = f"{table}/data/{uuid.uuid4().hex}"
    df.withColumn("stored_part", part).write.mode("errorifexists").partitionBy("stored_part").parquet(folder)
    fs, root = _fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(root)]
    written = {int(m[1]): f"{folder}/{m[0]}" for m in map(_PART_FOLDER.match, names) if m}
    replaced = {int(p) for p in parts}
    if not written.keys() <= replaced:
        raise ValueError(f"rows outside the parts to replace: {sorted(written.keys() - replaced)[:5]}")
    while True:
        newest = current_parts(spark, table)
        if manifest is not None and any(newest.get(p) != manifest.get(p) for p in replaced):
            raise ConflictError(f"parts of {table} were replaced by another writer")
        content = {p: f for p, f in newest.items() if p not in replaced} | written
        number = max(_numbers(spark, table), default=0) + 1
        if _create(spark, f"{table}/manifests/{number:010d}.json", json.dumps(content, sort_keys=True) + "\n"):
            return


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file; false if it exists already."""
    fs, target = _fs(spark, path)
    try:
        stream = fs.create(target, False)
    except Py4JJavaError as error:
        if fs.exists(target):
            return False
        raise error
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return True
