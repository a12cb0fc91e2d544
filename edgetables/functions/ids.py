"""Column expressions for reading ids and labels out of raw text.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation and runs where the data lives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters an id may contain: ASCII digits and a sign.
ID_CHARS = "0123456789+-"


def parse_id(text: Column) -> Column:
    """The signed 64-bit id spelled by ``text``, or NULL when it is not one.

    An id is an optional sign followed by decimal digits and nothing else.
    Text holding any other character (spaces, letters, a decimal point) is
    rejected first, since a plain cast would trim padding; ``try_cast`` then
    rejects a misplaced or doubled sign, a sign without digits, and values
    outside 64 bits.  Large ids stay exact because the value never passes
    through a double.  A character whitelist costs a fraction of a regular
    expression per row, which matters on the largest input.
    """
    only_id_chars = F.length(F.translate(text, ID_CHARS, "")) == 0
    return F.when(only_id_chars, text.try_cast("bigint"))


def normalize_relationship(rel: Column) -> Column:
    """Relationship type with surrounding white space trimmed and lower-cased."""
    return F.lower(F.regexp_replace(rel, r"^\s+|\s+$", ""))
