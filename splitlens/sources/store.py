"""The results store: reports saved earlier, replaced by (name, parameter label, platform).

The store is a versioned Parquet folder. Each save writes a complete new version and only then
appends a commit record, so a reader always sees a whole version: a stop between removing a
key's rows and adding its new ones can never be observed. Version 0 may point at an existing
table, which is then read, never changed.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()), T.StructField("os", T.StringType()),
    T.StructField("toggle", T.StringType()), T.StructField("params", T.StringType()),
    T.StructField("groups", T.StringType()), T.StructField("metric_name", T.StringType()),
    T.StructField("control_sample_size", T.LongType()), T.StructField("test_sample_size", T.LongType()),
    T.StructField("test", T.DoubleType()), T.StructField("control", T.DoubleType()),
    T.StructField("diff_abs", T.DoubleType()), T.StructField("diff_rel", T.DoubleType()),
    T.StructField("p_value_ztest", T.DoubleType()), T.StructField("significance_ztest", T.IntegerType()),
    T.StructField("p_value_ttest", T.DoubleType()), T.StructField("significance_ttest", T.IntegerType()),
    T.StructField("significance_text", T.StringType()),
])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]
KEY = ["toggle", "params", "os"]

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("path", T.StringType())])


def to_store_rows(report: DataFrame) -> DataFrame:
    """Report rows in store columns; the store's p-values hold the corrected ones."""
    renamed = report.withColumnsRenamed({"p_value_ztest_corrected": "p_value_ztest",
                                         "p_value_ttest_corrected": "p_value_ttest"})
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORE_SCHEMA.fields])


def without_keys(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Store rows whose (toggle, params, os) is not among ``keys``; NULL never matches."""
    return store.join(keys.select(*KEY).distinct(), on=KEY, how="left_anti")


def replace_rows(store: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Remove every stored row of the keys present in ``report_rows``, then add those rows.

    An empty report has no keys, so it leaves the store as it is.
    """
    return without_keys(store, report_rows).unionByName(report_rows)


class ResultsStore:
    """A versioned results store under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def _commits(self) -> str:
        return os.path.join(self.root, "_commits")

    def _log(self) -> list[tuple[int, str]]:
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits).collect()
        except AnalysisException:
            return []
        return sorted((r["version"], r["path"]) for r in rows if r["version"] is not None)

    def version(self) -> int | None:
        log = self._log()
        return log[-1][0] if log else None

    def path_of(self, version: int) -> str:
        return dict(self._log())[version]

    def read(self, version: int | None = None) -> DataFrame:
        log = dict(self._log())
        if not log:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        v = max(log) if version is None else version
        return self.spark.read.schema(STORE_SCHEMA).parquet(log[v])

    def _files(self):
        """The folder of commit records and its file system."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._commits)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _following(self) -> int:
        """The number after the last record, be that complete or not: a record without content is no version."""
        folder, files = self._files()
        names = [x.getPath().getName() for x in files.listStatus(folder)] if files.exists(folder) else []
        return max([int(x[:12]) for x in names if x.endswith(".json") and x[:12].isdigit()], default=-1) + 1

    def _record(self, version: int, path: str) -> bool:
        """Record a version; False if another save has recorded it, which the file system decides.

        The record is written under a hidden name and then renamed, so a stop leaves none or a whole one.
        """
        jvm, (folder, files) = self.spark.sparkContext._jvm, self._files()
        hidden = jvm.org.apache.hadoop.fs.Path(folder, f".{uuid.uuid4().hex}")
        out = files.create(hidden, False)
        out.write(bytearray(json.dumps({"version": version, "path": path}).encode()))
        out.close()
        record = jvm.org.apache.hadoop.fs.Path(folder, f"{version:012d}.json")
        keep_others = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            context.rename(files.makeQualified(hidden), files.makeQualified(record), keep_others)
        except Py4JJavaError:
            files.delete(hidden, False)
            if files.exists(record):
                return False
            raise
        return True

    def start_from(self, table_path: str) -> "ResultsStore":
        """Use an existing table as version 0 unless the store already has versions."""
        if self.version() is None:
            self._record(0, table_path)
        return self

    def update(self, change: Callable[[DataFrame], DataFrame]) -> int:
        """Write what ``change`` makes of the current rows as the next version; returns the version.

        If another save comes first, the change is made again, to the rows that it left.
        """
        while True:
            following, current = self._following(), self.version()
            path = os.path.join(self.root, "data", uuid.uuid4().hex)
            change(self.read(current)).select(*STORE_COLUMNS).write.parquet(path)
            if self._record(following, path):
                return following
