"""The star schema: table definitions and the transformations that build them from the source.

All transformations take and return DataFrames; nothing in this package writes data.
"""
