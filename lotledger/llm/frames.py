"""Small helpers for the operators: row keys, sized broadcasts and column handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import reliable_checkpoint

#: Rows up to which a materialised table of a few plain columns is broadcast (tens of MB); larger ones are shuffled.
BROADCAST_ROWS = 500_000


def row_keys(*columns: str) -> list[Column]:
    """Two hashes, 96 bits together, that name a row by the given columns.

    Ids may be null or repeat, so operators that send results back to their documents join
    on these.  Rows equal in all the columns share their key and so their result.
    """
    return [F.xxhash64(*columns).alias("_k1"), F.hash(F.lit(1), *columns).alias("_k2")]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder.

    Besides cutting the lineage, it lets a join of an aggregate plan its own shuffles, so
    that Spark may split a hot key's rows over several tasks.
    """
    return reliable_checkpoint(df)


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table marked for broadcast if it has at most ``limit`` rows, or else as it is."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def with_results(docs: DataFrame, results: dict[str, Column]) -> DataFrame:
    """``docs`` with result columns; an input column of the same name (in any case) gives way."""
    names = {n.lower() for n in results}
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names],
                       *[v.alias(k) for k, v in results.items()])
