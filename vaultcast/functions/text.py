"""Text normalisation.

Python's ``str.strip()`` removes every Unicode white-space character and the
four information separators U+001C..U+001F.  Spark's ``trim`` removes only the
ASCII space unless it is told which characters to remove.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space and U+001C..U+001F.
EDGE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space, keeping case and inner text.

    ``trim`` only looks at the ends of a text, where a regular expression would try every character.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(EDGE_SPACE))


def text_or_fallback(col: Column | str, fallback: str) -> Column:
    """Stripped text; null or empty text becomes ``fallback``."""
    return F.coalesce(F.nullif(strip_text(col), F.lit("")), F.lit(fallback))


def feature_suffix(col: Column | str) -> Column:
    """Stable column-name suffix of a category value.

    Stripped, lower-cased, spaces and hyphens turned into ``_``, characters
    other than letters, digits and ``_`` dropped, and ``unknown`` when nothing
    is left.
    """
    lowered = F.lower(strip_text(col))
    underscored = F.regexp_replace(lowered, r"[ \-]", "_")
    kept = F.regexp_replace(underscored, r"(?U)[^\p{Alnum}_]", "")
    return F.when(kept == "", F.lit("unknown")).otherwise(kept)
