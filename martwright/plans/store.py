"""Snapshot storage for the warehouse and the customer report on plain Parquet.

Parquet tables cannot be updated in place, and overwriting a table that is being read fails. So
each load or refresh writes its tables into a new, uniquely named folder and then appends one row
to a small manifest table; readers take the newest manifest row of a kind. A run that stops
before its manifest row leaves the previous snapshot current and readable, and a rerun writes a
fresh folder. Old snapshots stay until the caller removes them; a newer one may still refer to their tables
(``Store.location``). One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("version", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("stamp", T.TimestampNTZType(), True),
        T.StructField("published_at", T.TimestampNTZType(), False),
        T.StructField("meta", T.StringType(), True),
    ]
)


def append_row(spark: SparkSession, path: str, values: dict, schema: T.StructType) -> None:
    """Append one row to a small Parquet table."""
    columns = [F.lit(None if values[f.name] is None else str(values[f.name])).cast(f.dataType).alias(f.name) for f in schema]
    spark.range(0, 1, 1, 1).select(*columns).write.mode("append").parquet(path)


@dataclass(frozen=True)
class Snapshot:
    """A folder of tables that becomes current once the store commits it."""

    store: Store
    kind: str
    version: int
    path: str
    kept: dict[str, str] = field(default_factory=dict)

    def keep(self, name: str, schema: T.StructType) -> DataFrame:
        """Carry an unchanged table over from the latest snapshot: its old folder is referred to, not copied."""
        self.kept[name] = self.store.location(self.store.latest(self.kind), name)
        return self.store.spark.read.schema(schema).parquet(self.kept[name])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of the snapshot and return it read back, with its lineage cut."""
        location = f"{self.path}/{name}"
        df.write.mode("errorifexists").parquet(location)
        return self.store.spark.read.schema(df.schema).parquet(location)


class Store:
    """Versioned tables under one root folder, published through an append-only manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rows: list | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST).parquet(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST)

    def _manifest_rows(self) -> list:
        # The manifest holds one row per published snapshot, so it stays small; it is read once
        # per store object and extended by this writer's own commits.
        if self._rows is None:
            self._rows = self.manifest().collect()
        return self._rows

    def latest(self, kind: str):
        """The newest committed manifest row of ``kind``, or None."""
        rows = [r for r in self._manifest_rows() if r.kind == kind]
        return max(rows, key=lambda r: r.version) if rows else None

    def version_of(self, kind: str, version: int):
        rows = [r for r in self._manifest_rows() if r.kind == kind and r.version == version]
        return rows[0] if rows else None

    def begin(self, kind: str) -> Snapshot:
        """A new, uncommitted snapshot folder of ``kind``, numbered after the latest one."""
        last = self.latest(kind)
        version = (last.version if last else 0) + 1
        folder = kind.replace("@", "/")
        return Snapshot(self, kind, version, f"{self.root}/{folder}/{version:08d}-{uuid.uuid4().hex[:12]}")

    def commit(self, snap: Snapshot, stamp: dt.datetime | None = None, meta: dict | None = None) -> None:
        """Make a snapshot current: the manifest row is written last.

        ``meta`` holds small facts about the snapshot (such as the largest surrogate key of each
        table) that later runs read without scanning the tables.
        """
        known = self._manifest_rows()
        meta = {**(meta or {}), **({"kept_tables": snap.kept} if snap.kept else {})}
        text = json.dumps(meta, sort_keys=True) if meta else None
        published = dt.datetime.now().replace(microsecond=0)
        row = Row(kind=snap.kind, version=snap.version, path=snap.path, stamp=stamp, published_at=published, meta=text)
        append_row(self.spark, self.manifest_path, row.asDict(), MANIFEST)
        known.append(row)

    def meta(self, kind: str) -> dict:
        """The ``meta`` of the latest snapshot of ``kind``; empty when there is none."""
        row = self.latest(kind)
        return json.loads(row.meta) if row is not None and row.meta else {}

    def record(self, kind: str, version: int, stamp: dt.datetime | None = None) -> None:
        """Publish a manifest row that carries no tables, such as a progress marker."""
        self.commit(Snapshot(self, kind, version, ""), stamp)

    @staticmethod
    def location(row, name: str) -> str:
        """The folder of a table of the snapshot behind a manifest row."""
        kept = json.loads(row.meta).get("kept_tables", {}) if row.meta else {}
        return kept.get(name, f"{row.path}/{name}")

    def read(self, kind: str, name: str, schema: T.StructType, version: int | None = None) -> DataFrame | None:
        """A table of the latest (or a given) committed snapshot of ``kind``, or None if there is none."""
        row = self.latest(kind) if version is None else self.version_of(kind, version)
        if row is None:
            return None
        return self.spark.read.schema(schema).parquet(self.location(row, name))

    def read_all(self, kind: str, name: str, schema: T.StructType) -> DataFrame:
        """A table's rows from every committed snapshot of ``kind`` together."""
        paths = [f"{r.path}/{name}" for r in self._manifest_rows() if r.kind == kind]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
