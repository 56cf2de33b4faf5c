"""Catalog-agnostic DataFrame operators: joins, ordering, set operations, graphs and similarity.

All operators handle data skew, so the rows of a hot key never end up in a single task.
"""
