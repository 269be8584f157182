"""Text cleaning expressions.

Names in the source carry tabs, line breaks and no-break spaces around them.
Spark's ``trim`` removes only U+0020, so cleaning trims an explicit set of
characters instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true, in code point
# order: the ASCII controls TAB, LF, VT, FF, CR, the separators U+001C..U+001F,
# SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, U+2000..U+200A, LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """NULL becomes ''; Unicode white space is stripped from both ends."""
    return F.btrim(F.coalesce(_col(c), F.lit("")), F.lit(UNICODE_WHITESPACE))


def normalize_key(c: Column | str) -> Column:
    """Lookup form of a name: cleaned, then lower-cased."""
    return F.lower(clean_text(c))


def null_or_blank(c: Column | str) -> Column:
    """True when a string is NULL or empty after stripping white space."""
    return clean_text(c) == F.lit("")
