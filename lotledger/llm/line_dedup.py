"""Removal of passages that repeat across documents, found as runs of three equal lines.

Every three consecutive lines of a document (blank lines don't count) form a window.  A
window that occurs more than once in the corpus stays where it comes first, by doc_id and
then by place in the text; the lines that its later occurrences cover are removed.  Windows
overlap, so a longer repeated passage is covered from its first line to its last.  The first
occurrence of a line is never removed.

Results by case: null text stays null and counts no lines; a text of fewer than three
non-blank lines is unchanged; a text of which all lines go becomes empty; rows equal in
doc_id and text count as one document and keep the same lines; null doc_ids come last in
the order; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import row_keys, stored, with_results


def repeated_windows(docs: DataFrame) -> DataFrame:
    """_k1, _k2, covered: for each document with later occurrences, the line numbers they cover."""
    lines = docs.where(F.col("text").contains("\n")).select(
        "doc_id", *row_keys("doc_id", "text"),
        F.expr("filter(transform(split(text, '\n', -1), (line, i) -> struct(i, line)), x -> x.line rlike '[^ \\t-\\r]')")
        .alias("_lines"))
    windows = lines.where(F.size("_lines") >= 3).select(
        "_k1", "_k2", "doc_id",
        F.explode(F.expr("""transform(sequence(0, size(_lines) - 3), j -> struct(
            array(_lines[j].i, _lines[j + 1].i, _lines[j + 2].i) AS at,
            xxhash64(_lines[j].line, _lines[j + 1].line, _lines[j + 2].line) AS h1,
            hash(_lines[j].line, _lines[j + 1].line, _lines[j + 2].line) AS h2))""")).alias("w"),
    ).select("_k1", "_k2", "w.h1", "w.h2", "w.at",
             F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_k1", "_k2", F.col("w.at")[0].alias("line"))
             .alias("place"))
    first = stored(windows.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                   .where("n > 1").drop("n"))
    later = windows.join(first, ["h1", "h2"]).where("place > first")
    return later.groupBy("_k1", "_k2").agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("covered"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any others) with later occurrences of repeated passages removed.

    Adds n_lines, n_removed_lines and removed_lines (their numbers from 0, ascending) and
    replaces text.
    """
    keyed = docs.select("*", *row_keys("doc_id", "text"))
    found = keyed.join(stored(repeated_windows(docs)), ["_k1", "_k2"], "left")
    lines = F.split("text", "\n", -1)
    kept = F.expr("array_except(sequence(0, size(split(text, '\n', -1)) - 1), covered)")
    found = found.select("*", lines.alias("_lines"), F.when(F.col("covered").isNotNull(), kept).alias("_kept"))
    out = with_results(found, {
        "text": F.when(F.col("_kept").isNull(), F.col("text"))
        .otherwise(F.expr("array_join(transform(_kept, i -> _lines[i]), '\n')")),
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long"),
        "n_removed_lines": F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).cast("long"),
        "removed_lines": F.coalesce(F.array_sort("covered"), F.array().cast("array<int>")),
    })
    return out.drop("_k1", "_k2", "_lines", "_kept", "covered")
