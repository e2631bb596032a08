"""Helpers that write SQL text for the DuckDB reference queries used in tests.

Ratios are computed in integer hundredths, ``sign * ((2|n| + |d|) // 2|d|)``,
so they round half away from zero exactly, as the library does.
"""

from __future__ import annotations


def sql_ratio(num: str, den: str, scale: int = 1) -> str:
    """SQL for round(scale * num / den, 2) as DOUBLE over exact decimals or integers."""
    n = f"(CAST(({num}) * 100 AS HUGEINT) * {100 * scale})"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100.0 END)"
    )

def sql_pct(cur: str, base: str) -> str:
    return sql_ratio(f"({cur}) - ({base})", base, 100)

def sql_with(*parts: str) -> str:
    return "WITH " + ",".join(parts)
