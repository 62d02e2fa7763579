"""Row and column filters shared by every listing.

All filters are Column expressions or semi/anti joins, so Catalyst can push them to the
Parquet scan (creation-day bounds do reach it; case-insensitive search cannot).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import created_between
from ..functions.text import contains_text


def project_fields(df: DataFrame, fields) -> DataFrame:
    """Keep the named fields, given as a list or one comma-separated string.

    Spaces around names are ignored; a repeated name is kept once, at its first mention;
    an unknown name raises ``ValueError``.
    """
    if isinstance(fields, str):
        fields = fields.split(",")
    names: list[str] = []
    for f in fields:
        f = f.strip()
        if f and f not in names:
            names.append(f)
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"unknown fields: {', '.join(unknown)}")
    return df.select(*names)


def filter_all(df: DataFrame, conditions: list[Column | None]) -> DataFrame:
    """AND the given conditions; None entries (parameters not given) are left out."""
    given = [c for c in conditions if c is not None]
    if not given:
        return df
    return df.where(reduce(lambda a, b: a & b, given))


def filter_created(df: DataFrame, start=None, end=None, column: str = "created_at") -> DataFrame:
    """Rows created from 00:00 UTC of start's day to the end of end's day; bounds optional."""
    return filter_all(df, [created_between(column, start, end)])


def search_text(df: DataFrame, columns: list[str], term: str | None) -> DataFrame:
    """Case-insensitive literal substring match on any column; empty term keeps all rows."""
    return filter_all(df, [contains_text(columns, term)])


def _id_frame(ids, key: str, spark) -> DataFrame:
    if isinstance(ids, DataFrame):
        col = ids.columns[0] if key not in ids.columns else key
        return ids.select(F.col(col).alias(key))
    return spark.createDataFrame([(i,) for i in ids], f"{key} string")


def filter_ids(df: DataFrame, key: str, include=None, exclude=None) -> DataFrame:
    """Keep rows whose key is in ``include`` and not in ``exclude``; exclusion wins.

    Either set may be a Python collection or a DataFrame of ids (for large sets); an
    absent set filters nothing and an empty include set keeps nothing.  The sets are
    applied as semi and anti joins, so repeated ids change nothing.
    """
    spark = df.sparkSession
    if include is not None:
        df = df.join(_id_frame(include, key, spark), key, "left_semi")
    if exclude is not None:
        ex = _id_frame(exclude, key, spark).where(F.col(key).isNotNull())
        df = df.join(ex, key, "left_anti")
    return df


def search_by_parent(df: DataFrame, parent: DataFrame, key: str, columns: list[str], term: str | None,
                     parent_key: str | None = None) -> DataFrame:
    """Rows whose parent (matched on ``key``) matches the text search on ``columns``.

    Used for orders by supplier or contact name and batches by product name; an absent or
    empty term keeps every row.  The matching parents are applied as a semi join.
    """
    cond = contains_text(columns, term)
    if cond is None:
        return df
    found = parent.where(cond).select(F.col(parent_key or key).alias(key))
    return df.join(found, key, "left_semi")


def filter_item_type(items: DataFrame, item_type: str | None) -> DataFrame:
    """Exact, case-sensitive equality on the item type; None keeps all."""
    if item_type is None:
        return items
    return items.where(F.col("item_type") == F.lit(item_type))


def lookup_keys(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows for the requested keys, and the requested keys that match no row."""
    req = keys.select(F.col(keys.columns[0]).alias(key)).where(F.col(key).isNotNull()).distinct()
    found = df.join(req, key, "left_semi")
    missing = req.join(df.select(key), key, "left_anti")
    return found, missing


def page_rows(df: DataFrame, order_col: str, page: int = 1, take: int | None = 5) -> DataFrame:
    """Newest first by ``order_col``; skip ``(page - 1) * take`` rows and keep ``take``.

    ``take=None`` keeps every row.  Planned as a top-k (TakeOrderedAndProject), so only
    ``page * take`` rows per task reach the final sort.
    """
    if page is None or int(page) < 1:
        raise ValueError("page must be at least 1")
    ordered = df.orderBy(F.col(order_col).desc())
    if take is None:
        return ordered
    if int(take) < 1:
        raise ValueError("take must be at least 1")
    skip = (int(page) - 1) * int(take)
    return ordered.limit(skip + int(take)).offset(skip) if skip else ordered.limit(int(take))


def with_count(rows: DataFrame, matching: DataFrame, name: str = "count") -> DataFrame:
    """Add the number of ``matching`` rows to every row of ``rows``, as a scalar subquery."""
    total = matching.agg(F.count(F.lit(1)).alias(name)).scalar()
    return rows.withColumn(name, total)
