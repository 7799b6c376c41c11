"""Relational building blocks that need more than one Spark call.

Global ranking and equal-count tiles without a single-partition window,
latest-row-per-key reductions, surrogate keys, nearest-place lookup,
distance joins on a spatial grid, and data-quality checks.
"""
