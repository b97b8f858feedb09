"""File-system checks through Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """True when a Spark write to ``table_path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, table_path.rstrip("/") + "/_SUCCESS")


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly below ``folder`` (names not starting with '_' or '.'), sorted."""
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(status.getPath().toString())
    return sorted(names)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``."""
    fs, jpath = _fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory())


def file_states(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of each data file at or below ``path``, sorted."""
    fs, jpath = _fs_and_path(spark, path)
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(found)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its store named, as file listings give it."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.makeQualified(jpath).toString()


def file_uri(spark: SparkSession, path: str) -> str:
    """``path`` with special characters escaped, as ``_metadata.file_path`` gives it."""
    return _fs_and_path(spark, path)[1].toUri().toString()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """``path`` itself if it is a file, else the data files directly below it."""
    fs, jpath = _fs_and_path(spark, path)
    return [path] if fs.exists(jpath) and fs.getFileStatus(jpath).isFile() else list_data_files(spark, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file at ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def write_text_at_once(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all."""
    folder, name = path.rsplit("/", 1)
    hidden = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    write_text(spark, hidden, text)
    fs, jhidden = _fs_and_path(spark, hidden)
    if not fs.rename(jhidden, _fs_and_path(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# A manifest is a folder of one small JSON file per finished item, written
# after the item itself is complete; it records progress, not data.

def record(spark: SparkSession, folder: str, run_key: str, item: str, rows: int) -> None:
    """Record that ``item`` of run ``run_key`` is complete."""
    entry = json.dumps({"run_key": run_key, "item": item, "rows": int(rows)})
    write_text(spark, f"{folder.rstrip('/')}/{_safe(item)}.json", entry)


def manifest_entries(spark: SparkSession, folder: str) -> list[dict]:
    fs, jpath = _fs_and_path(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.endswith(".json"):
            out.append(json.loads(read_text(spark, status.getPath().toString())))
    return out


def recorded(spark: SparkSession, folder: str, run_key: str) -> dict[str, int]:
    """``{item: rows}`` recorded for ``run_key``."""
    return {e["item"]: e["rows"] for e in manifest_entries(spark, folder) if e["run_key"] == run_key}


def _safe(item: str) -> str:
    return "".join(c if c.isalnum() or c in "-_." else "_" for c in item)
