"""Change requests as delivered: redeliveries removed, documents parsed and typed.

A change request is an envelope (change_id, actor_user_id, ts, entity, op, target_id) and
an optional JSON document.  Copies of one change_id are identical rows, so they collapse
to one.  Documents are parsed with Spark's VARIANT type: ``try_parse_json`` rejects cut-off
text, and ``schema_of_variant`` gives the JSON type of every field, so a number sent as text
(``"1.5L"``) or text sent as a number is caught exactly, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from ..functions.cache import per_context
from ..operators.numbering import number_rows
from ..schema import DOCUMENTS

ENVELOPE = ["change_id", "actor_user_id", "ts", "entity", "op", "target_id"]
NUMERIC_JSON = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (redelivered copies are identical rows)."""
    return changes.dropDuplicates(["change_id"])


def dedupe_change_requests(changes: DataFrame) -> DataFrame:
    """Distinct changes with their delivery count and the order they apply in.

    ``apply_rank`` numbers all distinct changes by (ts, change_id), so a late row ranks by
    its own timestamp.  Numbering runs over range slices, not in one task.
    """
    counted = changes.groupBy(*ENVELOPE).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    ranked = number_rows(counted, ["ts", "change_id"], name="apply_rank")
    return ranked.select(*ENVELOPE, "copies", F.col("apply_rank").cast("bigint").alias("apply_rank"))


def _sub(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _value_ok(v: Column, dtype) -> Column:
    """True when the variant is absent, JSON null, or of the JSON kind ``dtype`` asks for."""
    kind = _json_type(v)
    missing = kind.isNull() | (kind == "VOID")
    if isinstance(dtype, StringType):
        return missing | (kind == "STRING")
    if isinstance(dtype, DoubleType):
        return missing | kind.isin(NUMERIC_JSON) | kind.startswith("DECIMAL")
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        element = dtype.elementType
        # A cast that only succeeds for arrays: cheaper than describing the whole sub-tree.
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.is_variant_null(v) | v.isNull() | (
            items.isNotNull() & F.forall(items, lambda x: _object_ok(x, element)))
    raise TypeError(f"no JSON check for {dtype}")


def _object_ok(v: Column, shape: StructType) -> Column:
    ok = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    for field in shape.fields:
        ok = ok & F.coalesce(_value_ok(_sub(v, field.name), field.dataType), F.lit(False))
    return ok


def _shape_columns():
    v = F.col("_v")
    shape_ok = F.lit(False)
    for entity in reversed(list(DOCUMENTS)):
        shape_ok = F.when(F.col("entity") == F.lit(entity), _object_ok(v, DOCUMENTS[entity])).otherwise(shape_ok)
    parsed = F.col("document").isNull() | F.coalesce(shape_ok, F.lit(False))
    keys = F.coalesce(F.json_object_keys(F.col("document")), F.array().cast("array<string>"))
    typed = [
        F.when(F.col("entity") == F.lit(entity), F.try_variant_get(v, "$", shape.simpleString())).alias(f"doc_{entity}")
        for entity, shape in DOCUMENTS.items()
    ]
    return parsed.alias("parsed"), keys.alias("sent_fields"), typed


shape_columns = per_context(_shape_columns)


def typed_documents(changes: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct changes with ``parsed``, ``sent_fields`` and one typed column ``doc_<entity>`` per entity.

    ``parsed`` is true when the document is null (deletes, account events) or is a JSON
    object whose present fields all have the declared JSON type of its entity's shape;
    unknown fields are ignored.  ``doc_<entity>`` holds the typed struct for parsed
    documents of that entity and is null elsewhere.  The JSON text is parsed once per row.
    """
    rows = changes.withColumn("_v", F.try_parse_json(F.col("document")))
    parsed, keys, typed = shape_columns()
    out = rows.select(*ENVELOPE, "document", "_v", parsed, keys)
    # Typed documents are read for every entity's rows; consumers look at them only where
    # ``parsed`` holds, so the (costly) shape check is not repeated per column.
    out = out.select(*ENVELOPE, "document", "parsed", "sent_fields", *typed)
    # Redeliveries are dropped after parsing: the shuffle then carries parsed rows, and
    # every consumer of the same change set reuses that one shuffle's output.
    return distinct_changes(out) if distinct else out


def parse_documents(changes: DataFrame, entity: str) -> DataFrame:
    """Distinct changes of one entity with ``parsed``, ``sent_fields`` and the typed ``doc``."""
    rows = typed_documents(changes.where(F.col("entity") == F.lit(entity)))
    return rows.select(*ENVELOPE, "document", "parsed", "sent_fields",
                       F.when(F.col("parsed"), F.col(f"doc_{entity}")).alias("doc"))


def read_documents(spark, path: str, entity: str) -> DataFrame:
    """Load JSON documents of one entity, one per line, from files; malformed lines are kept.

    Every line becomes a row with its raw text, ``parsed`` and the typed ``doc`` (null when
    the line is not a document of the entity's shape), so rejected input stays visible.
    """
    raw = spark.read.text(path).select(F.col("value").alias("document"))
    rows = raw.select(
        F.xxhash64("document").alias("change_id"), F.lit(None).cast("string").alias("actor_user_id"),
        F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(entity).alias("entity"), F.lit("post").alias("op"),
        F.lit(None).cast("string").alias("target_id"), "document")
    docs = typed_documents(rows)
    return docs.select("document", "parsed", "sent_fields",
                       F.when(F.col("parsed"), F.col(f"doc_{entity}")).alias("doc"))


def read_change_documents(changes: DataFrame) -> DataFrame:
    """Every distinct change with whether its document parses under its entity's shape.

    Account events and deletes carry no document and count as parsed.
    """
    return typed_documents(changes).select(*ENVELOPE, "document", "parsed", "sent_fields")


def sent(field: str) -> Column:
    """Whether a top-level field was present in the document (absent and null differ)."""
    return F.array_contains(F.col("sent_fields"), F.lit(field))
