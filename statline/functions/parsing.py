"""Lenient parsers for the raw text columns.

Raw exports carry junk ('DNP', 'n/a', impossible dates).  Spark runs with
ANSI casts, which raise on junk, so every parser tests the text's shape
first and uses `try_*` conversions: junk becomes NULL, never an error.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
# Month name or three-letter abbreviation, 1-2 digit day, comma, 4-digit year.
NAMED_DATE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Date patterns tried in order: abbreviated month, full month name, ISO.
DATE_PATTERNS = ("MMM d, yyyy", "MMMM d, yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: Column | str) -> Column:
    """True when the text is digits with an optional fractional part."""
    return F.coalesce(_col(text).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_minutes(text: Column | str) -> Column:
    """Minutes played as a double, or NULL unless the text is a plain decimal.

    'DNP', '', 'NaN', '-1' and clock values such as '34:12' give NULL, so a
    following `> 0` filter drops them.
    """
    t = _col(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_game_date(text: Column | str) -> Column:
    """Date from 'OCT 05, 1996', 'Oct 5, 1996', 'October 5, 1996' or '1996-10-05'.

    Month names match in any letter case.  Impossible dates ('FEB 30, 1997'),
    other text and NULL give NULL.
    """
    t = _col(text)
    named = F.coalesce(*[F.try_to_date(t, p) for p in DATE_PATTERNS])
    return F.when(t.rlike(NAMED_DATE), named).when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_money(text: Column | str) -> Column:
    """Whole dollars from text such as '$1,234,567' or '$1,234.50' (gives 1234).

    Every '$' and ',' is removed; what remains must be digits with an
    optional fraction, which is cut off.  'n/a', empty and NULL give NULL.
    """
    digits = F.regexp_replace(_col(text), r"[$,]", "")
    whole = F.regexp_extract(digits, r"^([0-9]+)(\.[0-9]+)?$", 1)
    return F.when(whole != "", whole.try_cast("long"))


def home_flag(matchup: Column | str) -> Column:
    """True when the matchup contains the literal 'vs.'; false otherwise, NULL included."""
    return F.coalesce(_col(matchup).contains("vs."), F.lit(False))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Translation pair that strips accents, derived from Unicode data.

    Every code point whose canonical decomposition is a base character
    followed only by combining marks maps to that base character; the
    combining marks themselves map to nothing.
    """
    src, dst, marks = [], [], []
    for cp in range(0x00C0, 0x3000):
        ch = chr(cp)
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and not unicodedata.combining(nfd[0]) and all(unicodedata.combining(m) for m in nfd[1:]):
            src.append(ch)
            dst.append(nfd[0])
    return "".join(src) + "".join(marks), "".join(dst)


def normalize_name(name: Column | str) -> Column:
    """Name key that ignores case, surrounding blanks, repeated blanks and accents.

    Canonical decomposition with combining marks dropped, then lower case,
    trimmed, and every run of white space turned into one space.
    """
    src, dst = _accent_table()
    stripped = F.translate(_col(name), src, dst)
    lowered = F.lower(stripped)
    trimmed = F.regexp_replace(lowered, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")
