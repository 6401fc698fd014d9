"""Column expressions for text keys, names and flags.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space: tab to carriage return, the four information separators,
# space, next line, no-break space, ogham space mark, en quad to hair space, line
# and paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITESPACE = "".join(
    chr(c)
    for c in [
        0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x001C, 0x001D, 0x001E, 0x001F,
        0x0020, 0x0085, 0x00A0, 0x1680,
        0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008,
        0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    ]
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove Unicode white space from both ends; ``trim`` only drops spaces."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_email(c: str | Column) -> Column:
    """Lower-case by Unicode default case mapping, then strip white space.

    There is no syntax check: the key is whatever text remains.
    """
    return strip_whitespace(F.lower(_col(c)))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL, empty or only white space."""
    return F.coalesce(strip_whitespace(c), F.lit("")) == F.lit("")


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """True when a value counts as absent for survivorship: NULL, or '' for text.

    Comparing a non-text column with '' would raise under ANSI mode, so the
    empty-text test is only added for string columns.
    """
    col = _col(c)
    if isinstance(dtype, T.StringType):
        return col.isNull() | (col == F.lit(""))
    return col.isNull()


def full_name(first: str | Column, middle: str | Column, last: str | Column) -> Column:
    """First, middle and last name joined by single spaces, NULL parts as ''.

    Without a middle name the result keeps two spaces, unlike ``concat_ws``.
    """
    return F.concat(
        F.coalesce(_col(first), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(middle), F.lit("")),
        F.lit(" "),
        F.coalesce(_col(last), F.lit("")),
    )


def to_flag(c: str | Column, dtype: T.DataType) -> Column:
    """Read a source flag as a strict boolean.

    A boolean flag is set only when true. A flag stored as text is set only
    when it reads 'true' in any case; '1', 'yes' and NULL are unset.
    """
    col = _col(c)
    if isinstance(dtype, T.BooleanType):
        return col.eqNullSafe(F.lit(True))
    return F.lower(col.cast("string")).eqNullSafe(F.lit("true"))


def phone_type_name(type_id: str | Column, names: dict[int, str]) -> Column:
    """Name of a phone number type id, NULL for an unknown id."""
    expr = None
    for key, name in names.items():
        cond = _col(type_id) == F.lit(key)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))
