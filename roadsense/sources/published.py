"""Publish sets of files that readers see whole or not at all.

A publication's files are written into a fresh folder, where nobody looks.  Then
one small file, its manifest, lists them, and readers take only files that a
manifest lists.  No folder is renamed, so this holds on object stores too.  A
manifest that is still being written isn't valid JSON and counts as absent.  A
writer that fails leaves files that no manifest lists; a publication that is
there already is not written again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

MANIFESTS = "_manifests"


@dataclass(frozen=True)
class Publication:
    """A name, the files published under it, and what the writer noted."""

    name: str
    files: list[str]
    notes: dict = field(default_factory=dict)


def store_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _files(spark: SparkSession, folder: str) -> list[str]:
    path, fs = store_path(spark, folder)
    found = []
    if fs.exists(path):
        listed = fs.listFiles(path, True)
        while listed.hasNext():
            file = listed.next().getPath()
            # Spark's own markers and checksums start with these.
            if not file.getName().startswith(("_", ".")):
                found.append(file.toString())
    return sorted(found)


def _read(spark: SparkSession, path) -> Publication | None:
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    try:
        return Publication(**json.loads(text))
    except ValueError:
        return None


def publication(spark: SparkSession, root: str, name: str) -> Publication | None:
    """What is published as ``name`` under ``root``, if anything."""
    path, fs = store_path(spark, f"{root}/{MANIFESTS}/{name}.json")
    return _read(spark, path) if fs.exists(path) else None


def publications(spark: SparkSession, root: str) -> list[Publication]:
    """Everything published under ``root``, by name."""
    folder, fs = store_path(spark, f"{root}/{MANIFESTS}")
    if not fs.exists(folder):
        return []
    paths = sorted((s.getPath() for s in fs.listStatus(folder)), key=lambda p: p.getName())
    found = [_read(spark, p) for p in paths if p.getName().endswith(".json")]
    return [p for p in found if p]


def publish(spark: SparkSession, root: str, name: str, write: Callable[[str], None],
            notes: dict | None = None) -> bool:
    """Publish what ``write`` puts into the folder that it is given.

    Returns false, without writing, if ``name`` is published already.  Should two
    writers publish one name at a time, readers see the files of one of them.
    """
    if publication(spark, root, name):
        return False
    folder = f"{root}/data/{name}/{uuid.uuid4().hex}"
    write(folder)
    told = {"name": name, "files": _files(spark, folder), "notes": notes or {}}
    path, fs = store_path(spark, f"{root}/{MANIFESTS}/{name}.json")
    out = fs.create(path, True)
    try:
        out.write(bytearray(json.dumps(told).encode()))
    finally:
        out.close()
    return True
