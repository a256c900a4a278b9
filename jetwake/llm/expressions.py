"""Spark SQL expressions shared by several operators."""

import json
from collections.abc import Iterable


def split_words(text_expr: str) -> str:
    """Return SQL that splits text into lowercase alphanumeric tokens. Null text yields an empty array."""
    return rf"array_remove(split(lower(nvl({text_expr}, '')), r'(?U)\P{{Alnum}}+'), '')"


def long_array(values: Iterable[int]) -> str:
    """Return SQL for a constant bigint array of any length, using one literal instead of an expression per element."""
    return f"from_json('{json.dumps(list(values))}', 'array<bigint>')"
