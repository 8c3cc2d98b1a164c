"""Normalization of manually entered text.

Case conversion applies only to ASCII letters, and only U+0020 counts as a space. Unicode case
mapping would let look-alikes such as the dotless i or the Kelvin sign match documented codes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    translate,
    trim,
    try_element_at,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Trim ``text`` and convert its ASCII letters to upper case."""
    return translate(trim(text), ascii_lowercase, ascii_uppercase)


def default_if_empty(text: Column, default: str) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return coalesce(nullif(text, lit("")), lit(default))


def map_values(value: Column | str, mapping: Mapping[object, object]) -> Column:
    """Look up ``value`` in ``mapping`` by exact match, returning null if it is not found."""
    entries = (lit(item) for entry in mapping.items() for item in entry)
    return try_element_at(create_map(*entries), value)


def map_codes(text: Column | str, mapping: Mapping[str, object]) -> Column:
    """Like :func:`map_values`, but ignoring case and surrounding spaces.

    Nearly all rows match exactly, so the exact lookup runs first to avoid normalizing them.
    """
    normalized_mapping = {code.upper(): value for code, value in mapping.items()}
    return coalesce(
        map_values(text, mapping), map_values(normalize_text(text), normalized_mapping)
    )


def match_code(text: Column | str, codes: Iterable[str]) -> Column:
    """Return the code that matches ``text``, ignoring case and surrounding spaces, or null if none does."""
    return map_codes(text, {code: code for code in codes})


def canonicalize_code(text: Column | str, codes: Iterable[str]) -> Column:
    """Return the canonical spelling of ``text`` if it matches a code, otherwise ``text`` unchanged."""
    return coalesce(match_code(text, codes), text)


def lookup_range_label(code: Column, ranges: Iterable[tuple[str, str, str]]) -> Column:
    """Return the label of the first inclusive ``(low, high, label)`` range that contains ``code``."""
    labels = (when(code.between(low, high), label) for low, high, label in ranges)
    return coalesce(*labels, lit(None).cast("string"))
