"""Tables published as whole snapshots.

A table is a folder of numbered versions (``v00000001``, ...), each a complete
Parquet data set.  A version becomes current only after all of its files are
written, when a small commit file (``_commits/v00000001.json``) is created;
readers take the highest committed version.  A failed or interrupted write
therefore leaves the previous snapshot readable, and a retried write simply
takes the next number.  An appended version holds the new rows only; its commit
file names the earlier versions that it continues.  The commit file also keeps the table's key high-water
mark, so generated keys are never reused after deletes, and the user who
published the version.  Dropping a table commits a tombstone: readers then see
no table, and the files stay for the retention policy to remove.

One writer per table at a time is assumed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources import files

_VERSION = re.compile(r"^v(\d{8})\.json$")


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return files.join(self.root, "_commits")

    def versions(self) -> list[int]:
        return sorted(int(m.group(1)) for n in files.list_names(self.spark, self._commits)
                      if (m := _VERSION.match(n)))

    def current_version(self) -> int | None:
        v = self.versions()
        if not v or self._commit(v[-1]).get("dropped"):
            return None
        return v[-1]

    def _commit(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, files.join(self._commits, f"v{version:08d}.json")))

    def exists(self) -> bool:
        return self.current_version() is not None

    def _data(self, version: int) -> str:
        return files.join(self.root, f"v{version:08d}")

    def metadata(self, version: int | None = None) -> dict:
        version = self.current_version() if version is None else version
        if version is None:
            return {}
        return self._commit(version)

    def read(self, version: int | None = None) -> DataFrame:
        version = self.current_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed snapshot in {self.root}")
        return self.spark.read.parquet(*map(self._data, [*self._commit(version).get("earlier", []), version]))

    def latest_rows(self) -> DataFrame:
        """The rows that the current version wrote itself: after an append, only the new ones."""
        return self.spark.read.parquet(self._data(self.current_version()))

    def publish(self, df: DataFrame, metadata: dict | None = None,
                check: Callable[[DataFrame], None] | None = None) -> int:
        """Write ``df`` as the next version and commit it; on failure the current version stays.

        ``check`` gets the written rows before they are committed and raises to reject them.
        """
        version = self._next_version()
        path = self._data(version)
        try:
            df.write.mode("errorifexists").parquet(path)
            if check:
                check(self.spark.read.parquet(path))
        except Exception:
            files.remove(self.spark, path)
            raise
        self._write_commit(version, metadata or {})
        return version

    def append(self, df: DataFrame, metadata: dict | None = None) -> int:
        """Commit a version that has the current rows and those of ``df``; only the latter are written."""
        current = self.current_version()
        earlier = [] if current is None else [*self._commit(current).get("earlier", []), current]
        return self.publish(df, {**(metadata or {}), "earlier": earlier})

    def _next_version(self) -> int:
        existing = [int(n[1:]) for n in files.list_names(self.spark, self.root) if re.match(r"^v\d{8}$", n)]
        return max(existing + self.versions() + [0]) + 1

    def _write_commit(self, version: int, metadata: dict) -> None:
        record = {"version": version, "published_by": self.spark.sparkContext.sparkUser(), **metadata}
        files.write_text(self.spark, files.join(self._commits, f"v{version:08d}.json"), json.dumps(record))

    def truncate(self, schema) -> int:
        """Publish an empty version with ``schema``: the table stays, without rows."""
        return self.publish(self.spark.createDataFrame([], schema))

    def drop(self) -> None:
        """Commit a tombstone: the table no longer exists for readers."""
        if self.exists():
            self._write_commit(self._next_version(), {"dropped": True})
