"""Storage paths through the Hadoop FileSystem API.

Works for any Hadoop-compatible file system (local, HDFS, object stores), because
every call goes through the JVM that Spark already runs. Only metadata calls are
made here: existence checks, listings, small marker files and renames. Table data
is always read and written by Spark jobs.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    is_dir: bool
    size: int
    modified_ms: int


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs_and_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, normalized form of a path (scheme included)."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.makeQualified(jpath).toString().rstrip("/") or "/"


def is_under(spark: SparkSession, path: str, root: str) -> bool:
    """True when path equals root or lies below it."""
    qp, qr = qualify(spark, path), qualify(spark, root)
    return qp == qr or qp.startswith(qr.rstrip("/") + "/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Direct children of a directory, sorted by name; empty if it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        p = st.getPath()
        out.append(
            FileEntry(
                path=p.toString(),
                name=p.getName(),
                is_dir=bool(st.isDirectory()),
                size=int(st.getLen()),
                modified_ms=int(st.getModificationTime()),
            )
        )
    return sorted(out, key=lambda e: e.name)


def usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number of files at or below a path, and their bytes, in one call."""
    fs, jpath = _fs_and_path(spark, path)
    summary = fs.getContentSummary(jpath)
    return int(summary.getFileCount()), int(summary.getLength())


def first_overlap(qualified: list[str]) -> tuple[str, str] | None:
    """Two of the given qualified paths that are equal or lie inside each other."""
    ordered = sorted(p.rstrip("/") + "/" for p in qualified)
    return next(((a[:-1], b[:-1]) for a, b in zip(ordered, ordered[1:]) if b.startswith(a)), None)


def check_not_read(df, destination: str) -> None:
    """Refuse a destination that holds, or lies inside, any file the DataFrame reads."""
    own = qualify(df.sparkSession, destination)
    for f in df.inputFiles():
        name = re.sub(r"^file:/+", "file:/", unquote(f))
        if name == own or name.startswith(own + "/") or own.startswith(name + "/"):
            raise ValueError(f"destination {destination} overlaps source file {f}")


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


_MADE_HERE: set[str] = set()


def made_here(spark: SparkSession, path: str) -> None:
    """Note a folder that this process wrote, so that it may delete it later."""
    _MADE_HERE.add(qualify(spark, path))


def delete_made_here(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process wrote it or one above it; False if it did not."""
    full = qualify(spark, path)
    if not any(full == made or full.startswith(made + "/") for made in _MADE_HERE):
        return False
    fs, jpath = _fs_and_path(spark, full)
    return bool(fs.delete(jpath, True))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move src to dst (parent directories are created). Raises if the move fails."""
    fs, jsrc = _fs_and_path(spark, src)
    _, jdst = _fs_and_path(spark, dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not move {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests), replacing an existing one."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or None if it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = _jvm(spark)
    stream = fs.open(jpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_json(spark: SparkSession, path: str, payload) -> None:
    write_text(spark, path, json.dumps(payload, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def join(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = f"{out}/{p.strip('/')}"
    return out


def status(spark: SparkSession, path: str) -> FileEntry | None:
    """Facts about one file or directory, or None if it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    st = fs.getFileStatus(jpath)
    p = st.getPath()
    return FileEntry(p.toString(), p.getName(), bool(st.isDirectory()), int(st.getLen()), int(st.getModificationTime()))
