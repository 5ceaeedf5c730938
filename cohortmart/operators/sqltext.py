"""Helpers that write exact-arithmetic SQL text for the DuckDB reference queries.

DuckDB divides decimals into doubles, so ratios are rounded in integers:
round(a / b) half away from zero is sign · ((2|a| + |b|) div (2|b|)).
"""


def ratio(num: str, den: str, places: int, num_scale: int = 2, den_scale: int = 0, scale_by: int = 1) -> str:
    """SQL for round(scale_by · num / den, places) as DECIMAL(18, places); NULL when den is 0 or NULL.

    `num` and `den` must be exact values with at most `num_scale` and
    `den_scale` decimals.
    """
    a = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {scale_by * 10 ** (den_scale + places)})"
    b = f"(CAST(NULLIF(({den}), 0) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    sign = f"(sign({a}) * sign({b}))"
    rounded = f"({sign} * ((2 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({rounded} AS DECIMAL(38,0)) * {unit} AS DECIMAL(18,{places}))"


def money(expr: str) -> str:
    """SQL rounding an exact decimal to cents as DECIMAL(18,2)."""
    return f"CAST(round({expr}, 2) AS DECIMAL(18,2))"
