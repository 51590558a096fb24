"""Column expressions with no clinical meaning: matching, parsing, rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker. They are written as Spark SQL
expression text and turned into one ``Column`` each, which keeps the number
of round trips between Python and the JVM per query small.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding blanks; group 1 is
# the number itself. Exponents, thousands separators, decimal commas, NaN and
# comparison prefixes such as "<0.2" do not match.
PLAIN_DECIMAL = r"^[ \t\r\n]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+))[ \t\r\n]*$"


def lit(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(expr: str, values: Iterable[str]) -> str:
    return f"{expr} IN ({', '.join(lit(v) for v in values)})"


def contains_any(expr: str, terms: Iterable[str]) -> str:
    """SQL: ``expr`` contains any of ``terms`` (literal substrings)."""
    return "(" + " OR ".join(f"contains({expr}, {lit(t)})" for t in terms) + ")"


def contains_all(expr: str, terms: Iterable[str]) -> str:
    return "(" + " AND ".join(f"contains({expr}, {lit(t)})" for t in terms) + ")"


def bare(expr: str) -> str:
    """SQL: text in lower case without white space around it."""
    return f"lower(trim(BOTH ' \\t\\n\\r\\u000b\\u000c' FROM {expr}))"


def words(expr: str) -> str:
    """SQL: the longest runs of letters and digits, in order."""
    return f"regexp_extract_all({expr}, '[\\\\p{{L}}\\\\p{{Nd}}]+', 0)"


def flag(cond: str) -> str:
    """SQL: 1 when ``cond`` holds, else 0 (NULL counts as false)."""
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"


def dec(value: str | int) -> str:
    """SQL: an exact decimal literal (a bare 0.3 would also be exact in Spark
    SQL, but the suffix states the intent)."""
    return f"{Decimal(str(value))}BD"


def parse_decimal(expr: str, precision: int, scale: int) -> str:
    """SQL: ``expr`` read as a plain decimal number, or NULL.

    Digits past ``scale`` are rounded half up; a value with more than
    ``precision - scale`` integer digits gives NULL.
    """
    number = f"regexp_extract({expr}, {lit(PLAIN_DECIMAL)}, 1)"
    return f"try_cast(nullif({number}, '') AS DECIMAL({precision}, {scale}))"


def divide_round(x: str, in_scale: int, divisor: str, places: int) -> str:
    """SQL: exactly ``x / divisor`` rounded half away from zero to ``places``,
    as a double.

    ``x`` is a decimal with ``in_scale`` places and ``divisor`` a positive
    decimal literal. The quotient is formed in integer arithmetic, so it is
    rounded once, at the last kept place, whatever the width of ``x``.
    """
    d = Decimal(divisor)
    d_scale = max(0, -d.as_tuple().exponent)
    d_unscaled = int(d.scaleb(d_scale))
    shift = places - in_scale + d_scale
    if shift < 0:
        raise ValueError("places too small for the input scale")
    unscaled = f"CAST(abs({x}) * {10**in_scale}BD AS DECIMAL(21, 0))"
    q = f"floor(({unscaled} * {2 * 10**shift}BD + {d_unscaled}BD) / {2 * d_unscaled}BD)"
    signed = f"CAST(CASE WHEN {x} < 0 THEN -{q} ELSE {q} END AS DECIMAL(24, 0))"
    unit = f"CAST('1E-{places}' AS DECIMAL({places}, {places}))"
    return f"CAST({signed} * {unit} AS DOUBLE)"


def pct_one_place(part: str, whole: str) -> str:
    """SQL: 100 * part / whole rounded half up to one place, exact, as a double;
    NULL when ``whole`` is 0 or either side is NULL. Both are non-negative counts."""
    p, w = f"CAST({part} AS DECIMAL(20, 0))", f"CAST({whole} AS DECIMAL(20, 0))"
    return f"CASE WHEN {whole} <> 0 THEN CAST(floor(({p} * 2000BD + {w}) / ({w} * 2BD)) AS DOUBLE) / 10.0D END"


def mean_tenths(sum_tenths: str, n: str) -> str:
    """SQL: mean of non-negative values given in whole tenths, rounded half up
    to one place, as a double; NULL when ``n`` is 0."""
    s, c = f"CAST({sum_tenths} AS DECIMAL(20, 0))", f"CAST({n} AS DECIMAL(20, 0))"
    return f"CASE WHEN {n} <> 0 THEN CAST(floor(({s} * 2BD + {c}) / ({c} * 2BD)) AS DOUBLE) / 10.0D END"


def col(expr: str) -> Column:
    """One ``Column`` from SQL expression text."""
    return F.expr(expr)
