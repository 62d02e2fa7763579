"""Building large column expressions once per running SparkContext."""

from __future__ import annotations


def per_context(build):
    """Cache a Column builder per running SparkContext.

    The rule expressions hold thousands of nodes; building them costs one call into the JVM
    per node, so they are built once per context and reused by every job.
    """
    cache: dict[int, object] = {}

    def get():
        from pyspark import SparkContext
        key = id(SparkContext._active_spark_context)
        if key not in cache:
            cache.clear()
            cache[key] = build()
        return cache[key]

    return get
