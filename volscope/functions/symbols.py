"""Ticker text normalisation.

Vendors, the feed and users send tickers in lower or mixed case and padded with
spaces, tabs or no-break spaces. The clean form is upper case with no
surrounding white space, Unicode separators included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of ASCII white space or any Unicode separator
# (categories Zs, Zl, Zp: no-break space, em space, ideographic space, ...).
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space, Unicode included; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, EDGE_SPACE, "")


def clean_symbol(col: Column | str) -> Column:
    """Trimmed, upper-cased ticker; NULL stays NULL, blank text becomes ''."""
    return F.upper(strip_space(col))


def is_blank(col: Column | str) -> Column:
    """True when the cleaned ticker is NULL or empty."""
    c = clean_symbol(col)
    return c.isNull() | (c == F.lit(""))
