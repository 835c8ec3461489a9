"""Deterministic business keys.

A key is built from parts: a null part becomes an empty slot, every other part
is printed (integers plainly, doubles as Python prints them), stripped of outer
white space and upper-cased; the parts are joined with ``|`` and the key is the
first 32 hexadecimal digits of the SHA-256 of that UTF-8 text.  Case and outer
spaces therefore never change a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultcast.functions.text import strip_text

KEY_SEPARATOR = "|"
KEY_HEX_DIGITS = 32


def key_part(value: Column | str, stripped: bool = False) -> Column:
    """One normalised part of a key.

    Integers and text print as Spark casts them; a double must first be
    printed with ``with_python_float_text`` and its text passed here.
    ``stripped=True`` skips the outer white-space removal for values that
    carry none (already cleaned text, integers, printed doubles).
    """
    col = F.col(value) if isinstance(value, str) else value
    text = col.cast("string")
    return F.coalesce(F.upper(text if stripped else strip_text(text)), F.lit(""))


def stable_hash(*parts: Column) -> Column:
    """32-hex SHA-256 key over already normalised parts (see ``key_part``)."""
    return F.substring(F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256), 1, KEY_HEX_DIGITS)


def literal_part(text: str) -> Column:
    """A constant key prefix such as ``PERIOD``."""
    return F.lit(text.strip().upper())
