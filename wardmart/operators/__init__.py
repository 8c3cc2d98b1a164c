"""Skew-resistant DataFrame operators that Spark lacks, composed from its built-in functions.

The operators are domain-agnostic: callers supply the column names.
"""
