"""Layered table storage on a shared folder.

Tables are Parquet folders under ``<root>/<layer>/<table>`` (layers such as bronze,
silver, gold, quarantine).  A table that is rebuilt from its own previous contents,
such as a keyed upsert target or a refreshed rollup, is written as a new version
folder and never over the files it reads.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6})$")


def work_root(spark: SparkSession) -> str:
    """Shared work folder of the cluster: the session's ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if missing."""
    jpath, fs = _hadoop_fs(spark, path)
    fs.mkdirs(jpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    jpath, fs = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (job state such as a saved schema), replacing it."""
    jpath, fs = _hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it does not exist."""
    jpath, fs = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str | None:
    """First line of a text file, unpacked if its name says that it is compressed; None when the file is empty."""
    jpath, fs = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(jpath)
    stream = fs.open(jpath)
    try:
        text = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()


@dataclass(frozen=True)
class Lake:
    """A root folder holding the layer namespaces of one deployment."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Lake":
        """A new, empty lake under the session's shared work folder."""
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return cls(spark, f"{work_root(spark)}/perilscope/{name}-{stamp}-{uuid.uuid4().hex[:8]}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def create_namespace(self, layer: str) -> None:
        make_dirs(self.spark, f"{self.root}/{layer}")

    def exists(self, layer: str, table: str) -> bool:
        return path_exists(self.spark, self.path(layer, table))

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace rows and schema of a table (all partitions); returns the stored table."""
        self.create_namespace(layer)
        if partition_by:
            # Let adaptive execution size the write tasks: a hot partition value is split
            # over several tasks and small ones are combined, instead of one task per value
            # or many small files per value.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            # Static mode: every partition is replaced, including ones the new rows lack.
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))
        if partition_by:
            # A partitioned write of no rows leaves no file to read the columns from.
            write_text(self.spark, f"{self.path(layer, table)}/_schema.json", df.schema.json())
        return self.read(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        self.create_namespace(layer)
        df.write.mode("append").parquet(self.path(layer, table))
        return self.read(layer, table)

    def read(self, layer: str, table: str, merge_schema: bool = False) -> DataFrame:
        """A stored table; ``merge_schema`` unites the schemas of files written as it grew."""
        reader = self.spark.read.option("mergeSchema", "true") if merge_schema else self.spark.read
        schema = read_text(self.spark, f"{self.path(layer, table)}/_schema.json")
        return (reader.schema(_schema(schema)) if schema else reader).parquet(self.path(layer, table))

    # Versioned tables: every commit is a new folder, the greatest one is current.

    def versions(self, layer: str, table: str, committed_only: bool = True) -> list[int]:
        """Version numbers of a table; by default only those whose write completed."""
        names = list_names(self.spark, self.path(layer, table))
        found = []
        for name in names:
            match = _VERSION.match(name)
            if match and (not committed_only or path_exists(self.spark, f"{self.path(layer, table)}/{name}/_SUCCESS")):
                found.append(int(match.group(1)))
        return sorted(found)

    def current_path(self, layer: str, table: str) -> str | None:
        versions = self.versions(layer, table)
        if not versions:
            return None
        return f"{self.path(layer, table)}/v{versions[-1]:06d}"

    def read_current(self, layer: str, table: str) -> DataFrame | None:
        current = self.current_path(layer, table)
        return None if current is None else self.spark.read.parquet(current)

    def commit_version(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write ``df`` as the next version of a table and return it read back."""
        target = self._next_version(layer, table)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def _next_version(self, layer: str, table: str) -> str:
        self.create_namespace(layer)
        # Number past any folder a failed write left behind; readers skip those.
        versions = self.versions(layer, table, committed_only=False)
        return f"{self.path(layer, table)}/v{(versions[-1] + 1) if versions else 1:06d}"

    # Tables in parts: a version holds only the parts that it changed, the others are those of earlier ones.

    def commit_parts(self, df: DataFrame, layer: str, table: str, part: str) -> None:
        """Write ``df`` as new contents of the parts that its column ``part`` names.

        Files of other parts stay as they are, and so do the ones replaced, for readers that still use them.
        Each task writes its own rows of every part, so rows aren't shuffled for it.
        """
        target = self._next_version(layer, table)
        write_text(self.spark, f"{target}.schema.json", df.drop(part).schema.json())
        df.write.mode("errorifexists").option("compression", "zstd").partitionBy(part).parquet(target)

    def read_parts(self, layer: str, table: str, parts: list[int] | None = None) -> DataFrame | None:
        """Current rows of a table in parts, or of some of its ``parts``; None before its first version."""
        root, current, schema = self.path(layer, table), {}, None
        for version in self.versions(layer, table):
            folder = f"{root}/v{version:06d}"
            schema = read_text(self.spark, f"{folder}.schema.json")
            for name in list_names(self.spark, folder):
                if "=" in name and (parts is None or int(name.split("=")[1]) in parts):
                    current[name] = f"{folder}/{name}"
        if schema is None:
            return None
        rows = self.spark.read.schema(_schema(schema))
        return rows.parquet(*current.values()) if current else self.spark.createDataFrame([], _schema(schema))


def _schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))
