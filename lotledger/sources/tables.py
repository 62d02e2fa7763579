"""Reading ledger tables under their declared schema.

A table is one Parquet dataset named ``<location>/<table>.parquet`` (a file or a folder
of part files).  Reading checks the file's columns against the declaration before any
data is touched: only Parquet footers are read, so the check costs the same at any size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def check_schema(name: str, found, declared) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def scan_table(spark: SparkSession, location: str, name: str, *paths: str) -> DataFrame:
    """Read one declared table, from ``paths`` if given; extra stored columns are dropped, never cast."""
    declared = TABLES[name]
    df = spark.read.parquet(*(paths or [table_path(location, name)]))
    check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def write_table(df: DataFrame, location: str, name: str, mode: str = "append") -> None:
    """Append rows to, or overwrite, one declared table; columns are taken in declared order."""
    declared = TABLES[name]
    df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields]).write.mode(mode).parquet(
        table_path(location, name))


class Ledger:
    """The ledger tables of one location, each read on first use.

    ``overrides`` replaces some tables by DataFrames (a change job's next state, or
    hand-built rows in tests); every other table is scanned from ``location``.
    """

    def __init__(self, spark: SparkSession, location: str | None, overrides: dict | None = None):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.location is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = scan_table(self.spark, self.location, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Ledger":
        merged = dict(self._frames)
        merged.update(frames)
        return Ledger(self.spark, self.location, merged)

    def names(self) -> list[str]:
        return list(TABLES)


def load_tables(spark: SparkSession, location: str, names: list[str] | None = None) -> DataFrame:
    """Read every ledger table under its declared schema and report its row count.

    A missing column or a different type raises :class:`SchemaMismatch` naming the table.
    All counts come from one job: the per-table counts are unioned before the action.
    """
    names = names or list(TABLES)
    parts = [
        scan_table(spark, location, n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table"), "rows"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
