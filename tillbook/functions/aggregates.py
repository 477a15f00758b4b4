"""Conditional aggregates that support partial aggregation before the shuffle."""

from tillbook.functions.sql import when


def sum_if(condition: str, value: str) -> str:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return f"coalesce(sum({when(condition, value)}), 0)"


def last_set(value: str, order: str) -> str:
    """Return the last non-null ``value``, ordered by ``order``."""
    return f"max_by({value}, {when(f'isnotnull({value})', order)})"


def first_set(value: str, order: str) -> str:
    """Return the first non-null ``value``, ordered by ``order``."""
    return f"min_by({value}, {when(f'isnotnull({value})', order)})"
