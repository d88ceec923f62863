"""The library's rules written as DuckDB SQL text.

These snippets state, in a second engine and with integer arithmetic, what
the Spark expressions compute: lenient parsing, exact means and ratios
rounded half away from zero.  Query modules compose them into SQL that
states their results, which the tests run against the same tables.
"""

from __future__ import annotations

MICRO = 1_000_000


def d_int(expr: str) -> str:
    return f"CAST({expr} AS HUGEINT)"


def d_micros(expr: str) -> str:
    """A value with up to 6 decimal places as an exact integer count of millionths."""
    return f"CAST(round(({expr}) * {MICRO}) AS HUGEINT)"


def d_ratio(num: str, den: str, digits: int) -> str:
    """Exact num / den of integer expressions, rounded half away from zero."""
    n, d, s = d_int(num), d_int(den), 10 ** digits
    return (
        f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d}))) / {s} END)"
    )


def d_mean(expr: str, digits: int) -> str:
    """Exact mean of non-NULL values (up to 6 decimals), rounded half away from zero."""
    s = f"sum({d_micros(expr)})"
    n = f"count({expr})"
    scale = 10 ** digits
    return (
        f"(CASE WHEN {n} > 0 THEN sign({s}) * "
        f"((2 * abs({s}) * {scale} + {n} * {MICRO}) // (2 * {n} * {MICRO})) / {scale} END)"
    )


def d_money(expr: str) -> str:
    """Whole dollars from '$1,234.50'-style text; NULL unless digits with optional fraction."""
    digits = f"replace(replace({expr}, '$', ''), ',', '')"
    return f"TRY_CAST(NULLIF(regexp_extract({digits}, '^([0-9]+)(\\.[0-9]+)?$', 1), '') AS BIGINT)"


def d_date(expr: str) -> str:
    """Date from month-name, abbreviation or ISO text; NULL otherwise."""
    return (
        f"CAST(CASE WHEN regexp_full_match({expr}, '[A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}') "
        f"THEN coalesce(try_strptime({expr}, '%b %d, %Y'), try_strptime({expr}, '%B %d, %Y')) "
        f"WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({expr}, '%Y-%m-%d') END AS DATE)"
    )


def d_minutes(expr: str) -> str:
    """Minutes as a double when the text is a plain decimal, else NULL."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({expr} AS DOUBLE) END)"


def d_norm(expr: str) -> str:
    """Name key in DuckDB: accents stripped, lower case, trimmed, blanks collapsed."""
    stripped = f"regexp_replace(lower(strip_accents({expr})), '^\\s+|\\s+$', '', 'g')"
    return f"regexp_replace({stripped}, '\\s+', ' ', 'g')"
