"""File-system helpers on the cluster's Hadoop file system.

Paths may be local, HDFS or object-store URIs; every call goes through the
Hadoop ``FileSystem`` of the active session, so the same code runs on a
laptop and on a cluster.  Scratch space lives under the session's
``spark.checkpoint.dir``, the shared folder a cluster names for lineage cuts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names and is-directory flags of the entries of a folder; empty if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder, searched recursively, holds a file that is not hidden or in a hidden folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    root = fs.makeQualified(p).toString()
    it = fs.listFiles(p, True)
    while it.hasNext():
        below = it.next().getPath().toString()[len(root):].strip("/").split("/")
        if not any(_hidden(name) for name in below):
            return True
    return False


def _hidden(name: str) -> bool:
    """Names that Spark's readers pass over: work folders and markers, but not ``_column=value`` folders."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    return bool(fs.rename(s, _jvm_path(spark, dst)))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: write a uniquely named sibling, then rename it.

    An existing file at ``path`` is left as it is and the call fails.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    tmp = _jvm_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise FileExistsError(path)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def scratch_root(spark: SparkSession) -> str:
    """The shared scratch folder named by the session's ``spark.checkpoint.dir``.

    Raises when the session names none: a cluster job must not fall back to a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for scratch data")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder under the scratch root, unique to this call."""
    path = f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    mkdirs(spark, path)
    return path


def stored(df: DataFrame, prefix: str = "stored") -> DataFrame:
    """Write ``df`` once as Parquet in a fresh scratch folder and read it from there.

    For rows that several jobs or several branches of one plan need: they are
    computed once, later reads take only the columns they use, and the files
    survive the loss of executors.
    """
    path = fresh_dir(df.sparkSession, prefix) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
