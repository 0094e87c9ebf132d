"""File-system helpers over Hadoop's FileSystem API, so the same code works on local disk and cluster storage."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one piece, replacing nothing: fails if ``path`` exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers only pass folders they created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def join(base: str, *names: str) -> str:
    return "/".join([base.rstrip("/")] + [n.strip("/") for n in names])


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths matching a glob pattern, sorted."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not move {src} to {dst}")


def rename_all(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move many files (from, to) of one file system, several at a time."""
    if not moves:
        return
    fs, path = _fs(spark, moves[0][0])[0], spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(pair: tuple[str, str]) -> None:
        if not fs.rename(path(pair[0]), path(pair[1])):
            raise OSError(f"could not move {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move, moves))
