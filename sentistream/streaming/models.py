"""Versioned model storage.

A model folder holds ``versions/v=<k>/rows`` (the model table) and
``versions/v=<k>/meta`` (one description row: kind, feature settings, the
batch it ends with and the rows merged so far). Rows are written before the
description, so a version without a description is incomplete and is never
loaded. Versions are never overwritten once complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentistream.streaming.store import read_or_none, write_part

META_SCHEMA = (
    "version bigint, run_id bigint, batch_id bigint, kind string, width int, signed boolean, "
    "normalized boolean, n_rows bigint"
)


class ModelNotFound(RuntimeError):
    pass


class WrongModelKind(RuntimeError):
    pass


class VersionExists(RuntimeError):
    pass


@dataclass
class ModelStore:
    spark: SparkSession
    root: str

    def _version_dir(self, version: int) -> str:
        return f"{self.root}/versions/v={version}"

    def catalogue(self) -> DataFrame | None:
        """Description rows of all complete versions."""
        return read_or_none(self.spark, f"{self.root}/versions/*/meta")

    def latest(self) -> tuple[int, dict] | None:
        cat = self.catalogue()
        if cat is None:
            return None
        top = cat.orderBy(F.col("version").desc()).limit(1).collect()
        return (top[0].version, top[0].asDict()) if top else None

    def version_of(self, run_id: int, batch_id: int) -> int | None:
        """The complete version that ends with this batch."""
        cat = self.catalogue()
        row = None if cat is None else cat.where((F.col("run_id") == run_id) & (F.col("batch_id") == batch_id)).first()
        return None if row is None else row.version

    def save(self, version: int, rows: DataFrame, meta: dict) -> None:
        """Write the model rows, then the description row that completes the version; refuses to replace a complete one."""
        d = self._version_dir(version)
        if read_or_none(self.spark, f"{d}/meta") is not None:
            raise VersionExists(f"model version {version} in {self.root} is complete")
        write_part(rows, f"{d}/rows")
        row = dict(meta, version=version)
        write_part(self.spark.createDataFrame([row], META_SCHEMA), f"{d}/meta")

    def rows(self, version: int) -> DataFrame:
        """Model rows of a version known to be complete."""
        return self.spark.read.parquet(f"{self._version_dir(version)}/rows")

    def load(self, kind: str, version: int | None = None) -> tuple[DataFrame, dict]:
        """Model rows of the newest complete version (or of ``version``)."""
        found = self.latest() if version is None else (version, None)
        if found is None:
            raise ModelNotFound(f"no complete model version in {self.root}")
        v, meta = found
        if meta is None:
            hit = read_or_none(self.spark, f"{self._version_dir(v)}/meta")
            rows = hit.collect() if hit is not None else []
            if not rows:
                raise ModelNotFound(f"model version {v} in {self.root} is missing or incomplete")
            meta = rows[0].asDict()
        if meta["kind"] != kind:
            raise WrongModelKind(f"model in {self.root} is {meta['kind']!r}, expected {kind!r}")
        rows = self.spark.read.parquet(f"{self._version_dir(v)}/rows")
        return rows, meta
