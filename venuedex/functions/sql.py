"""Helpers for building Spark SQL expression strings."""

from collections.abc import Collection, Iterable


def literal(value: str) -> str:
    """Return ``value`` as a SQL string literal, escaping backslashes, quotes and variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def is_in(value: str, choices: Collection[str]) -> str:
    """Build an ``IN`` predicate over string literals, or ``false`` if ``choices`` is empty."""
    return f"{value} IN ({literals(choices)})" if choices else "false"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def row_hash(columns: Iterable[str]) -> str:
    """Compute a null-aware 64-bit hash of the columns.

    Spark's built-in hash skips nulls, so it would not detect a value shifting into an adjacent null column.
    """
    return f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in columns)})"


def multiset_hash(columns: Iterable[str]) -> str:
    """Aggregate rows, including duplicates, into an order-independent checksum.

    Checksums are additive: the sum of two equals the checksum of their combined rows.
    """
    return f"sum(CAST({row_hash(columns)} AS decimal(28)))"
