"""Text clean-up for ids and names.

Ids arrive padded with ordinary, no-break or ideographic spaces, so staging
strips every leading and trailing character of Unicode category Zs. Tabs are
not in that category and stay attached to the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of Unicode general category Zs (space separators):
# U+0020, U+00A0, U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def blank_to_null(c: Column | str) -> Column:
    """Strip the value and turn what is left into NULL when it is empty."""
    return F.nullif(strip_spaces(c), F.lit(""))


def placeholder_id(prefix: str, c: Column | str) -> Column:
    """Prefix an id, e.g. ``unmapped_<account_id>``; a NULL id gives NULL."""
    return F.concat(F.lit(prefix), _col(c))
