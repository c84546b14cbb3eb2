"""Scalar functions built as Spark SQL expression strings.

These are applied to hundreds of columns at a time. A SQL string needs a single JVM call, whereas
the same expression built from ``Column`` objects needs one call per node.
"""
