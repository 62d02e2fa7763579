"""Publishing ledger tables as numbered versions that readers see whole or not at all.

Layout under a root folder::

    <root>/v<N>-<attempt>/<table>/    Parquet data written by one attempt at version N
    <root>/_manifests/v<N>.json       written last: the folders that hold each table at version N
    <root>/_tags/<tag>-<N>            finds the version that carries a tag

A version exists for readers only once its manifest is there, so a failed publish leaves
nothing visible and blocks nobody.  The manifest appears by a rename that fails when the
version is taken: of several writers of one version, one wins and the others get
:class:`PublishConflict`.  A table that only gained rows keeps its folders and gets one more
with the new rows; a table that did not change keeps its folders.

All file operations go through Hadoop's FileSystem API, so the same code works on local
disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLES
from .tables import scan_table


class PublishConflict(RuntimeError):
    """Another writer published the version that this one was about to publish."""


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.root = self._absolute(root.rstrip("/"))
        self._fs = self._Path(self.root).getFileSystem(self._conf)

    # -- file helpers -------------------------------------------------------------------
    def _absolute(self, path: str) -> str:
        path = self._Path(path)
        return path.getFileSystem(self._conf).makeQualified(path).toString()

    def _path(self, *parts: str):
        return self._Path("/".join([self.root, *parts]))

    def _write_text(self, path, text: str, overwrite: bool = True) -> None:
        out = self._fs.create(path, overwrite)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path) -> str:
        stream = self._fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # -- versions -----------------------------------------------------------------------
    def versions(self) -> list[int]:
        d = self._path("_manifests")
        if not self._fs.exists(d):
            return []
        out = []
        for status in self._fs.listStatus(d):
            name = status.getPath().getName()
            if name.startswith("v") and name.endswith(".json"):
                out.append(int(name[1:-5]))
        return sorted(out)

    def latest(self) -> int:
        v = self.versions()
        return v[-1] if v else 0

    def manifest(self, version: int | None = None) -> dict:
        version = self.latest() if version is None else version
        if version == 0:
            return {"version": 0, "tables": {}}
        return json.loads(self._read_text(self._path("_manifests", f"v{version}.json")))

    def folders(self, table: str, version: int | None = None) -> list[str]:
        """Absolute folders that together hold ``table`` at ``version`` (latest by default)."""
        return [f if ":/" in f else f"{self.root}/{f}" for f in self.manifest(version)["tables"][table]]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        folders = self.folders(table, version)
        return scan_table(self.spark, self.root, table, *folders) if table in TABLES else self.spark.read.parquet(*folders)

    def tagged(self, tag: str) -> int | None:
        """The version published with ``tag``, if any."""
        for status in self._fs.globStatus(self._path("_tags", f"{tag}-*")) or []:
            version = int(status.getPath().getName().rpartition("-")[2])
            if self._fs.exists(self._path("_manifests", f"v{version}.json")) and self.manifest(version)["tag"] == tag:
                return version
        return None

    def publish(self, replaced: dict[str, DataFrame], appended: dict[str, DataFrame] | None = None,
                base: dict[str, str] | None = None, tag: str | None = None, follows: int | None = None) -> int:
        """Publish the next version and return its number.

        ``replaced`` holds whole tables, ``appended`` only new rows; every other table stays as
        it was in version ``follows`` (the latest by default), which the new one must come right
        after.  ``base`` maps tables to stored datasets outside this store, where the first
        version starts.  ``tag`` is kept with the version, see :meth:`tagged`.
        """
        follows = self.latest() if follows is None else follows
        version = follows + 1
        tables = dict(self.manifest(follows)["tables"]) if follows else {
            name: [self._absolute(path)] for name, path in (base or {}).items()}
        attempt = f"v{version}-{uuid.uuid4().hex}"
        for name, rows in [*replaced.items(), *(appended or {}).items()]:
            rows.write.parquet(f"{self.root}/{attempt}/{name}")
            earlier = [] if name in replaced else tables.get(name, [])
            tables[name] = [*earlier, f"{attempt}/{name}"]
        if tag:
            self._write_text(self._path("_tags", f"{tag}-{version}"), "")
        draft = self._path(attempt, "manifest.json")
        self._write_text(draft, json.dumps({"version": version, "tables": tables, "tag": tag}, sort_keys=True))
        self._reveal(draft, self._path("_manifests", f"v{version}.json"))
        return version

    def _reveal(self, draft, manifest) -> None:
        sc = self.spark.sparkContext
        self._fs.mkdirs(manifest.getParent())
        options = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(manifest.toUri(), self._conf).rename(draft, manifest, options)
        except Exception as exc:
            if self._fs.exists(manifest):
                raise PublishConflict(f"{manifest.toString()} was published by another writer") from exc
            raise


def store_root(spark: SparkSession, location: str, purpose: str) -> str:
    """Folder where a job publishes the versions it derives from the tables at ``location``.

    ``spark.lotledger.warehouse`` names it when set; otherwise a folder inside the shared
    ``spark.checkpoint.dir`` is used, so every executor can reach it.
    """
    base = spark.conf.get("spark.lotledger.warehouse", None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not ckpt:
            raise RuntimeError("set spark.lotledger.warehouse or spark.checkpoint.dir to a shared folder")
        base = os.path.join(ckpt.replace("file:", ""), "lotledger-warehouse")
    name = location.rstrip("/").replace("/", "_").replace(":", "_").strip("_")
    return os.path.join(base, name, purpose)
