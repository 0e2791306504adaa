"""Table states kept as Parquet folders under one root.

Every write goes to a new version folder (``<root>/<table>/v000001``...). Spark's
commit protocol writes ``_SUCCESS`` only once all files are in place, so a
version is published exactly when that marker exists; a stopped write leaves an
unpublished folder that readers ignore. Nothing is ever overwritten in place,
so a plan can read one state of a table while the next state is written.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, which also holds written table states."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


class FileSystem:
    """Minimal listing and marker checks through Hadoop's FileSystem (any scheme Spark reads)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def is_folder(self, path: str) -> bool:
        p = self._Path(path)
        return bool(self._fs.exists(p)) and bool(self._fs.getFileStatus(p).isDirectory())

    def fingerprint(self, path: str) -> str:
        """Names, sizes and times of all files below a folder, as one hash; it changes when any file does."""
        found, files = [], self._fs.listFiles(self._Path(path), True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def write_text(self, path: str, text: str) -> None:
        """Write a small file; it appears under its name only when complete."""
        tmp = self._Path(path + ".tmp")
        out = self._fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, self._Path(path)):
            raise RuntimeError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


class TableStore:
    """Named tables under a root, each write a new, atomically published version."""

    def __init__(self, spark: SparkSession, root: str,
                 on_write: Callable[[str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)
        self.on_write = on_write

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        found = []
        for entry in self.fs.list_names(self.table_dir(name)):
            m = _VERSION.match(entry)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def published(self, name: str) -> str | None:
        """Path of the newest complete version of a table, or None."""
        for v in reversed(self._versions(name)):
            path = f"{self.table_dir(name)}/v{v:06d}"
            if self.fs.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def has(self, name: str) -> bool:
        return self.published(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.published(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no published state under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table and return the published state read back."""
        versions = self._versions(name)
        path = f"{self.table_dir(name)}/v{(versions[-1] + 1 if versions else 1):06d}"
        df.write.mode("errorifexists").parquet(path)
        if self.on_write is not None:
            self.on_write(name)
        return self.spark.read.parquet(path)

    def write_once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reuse a published state of the table if one exists, else build and write it."""
        if self.has(name):
            return self.read(name)
        return self.write(name, build())
