"""Typed reads of numbers written as text.

Each parser returns the typed value, or NULL when the text is not a valid
number of that kind; callers decide what a NULL means (reject or default).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderyard.functions.text import as_col, is_blank

# Patterns end with \z, as $ would let a final line feed pass.
# A plain decimal: optional sign, digits with an optional point, outer spaces allowed.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *\z"
# A whole number written in digits only, outer spaces allowed.
DIGITS_TEXT = r"^ *[0-9]+ *\z"
# An optionally signed whole number, outer spaces allowed.
SIGNED_DIGITS_TEXT = r"^ *[+-]?[0-9]+ *\z"


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to `scale` places; NULL if malformed or too large."""
    c = as_col(c)
    return F.when(c.rlike(DECIMAL_TEXT),
                  F.trim(c).try_cast(f"decimal({precision},{scale})"))


def parse_money(c) -> Column:
    """Money text: every '$' and ',' dropped, the rest a decimal rounded half up to cents."""
    return parse_decimal(F.translate(as_col(c), "$,", ""), 12, 2)


def parse_whole(c, type_name: str = "int") -> Column:
    """Digits only (no sign, point or exponent); NULL if malformed or too large."""
    c = as_col(c)
    return F.when(c.rlike(DIGITS_TEXT), F.trim(c).try_cast(type_name))


def parse_signed_long(c) -> Column:
    """Optionally signed integer text that fits a long; NULL otherwise."""
    c = as_col(c)
    return F.when(c.rlike(SIGNED_DIGITS_TEXT), F.trim(c).try_cast("long"))


def parse_discount(c) -> Column:
    """Discount fraction: rounded half up to 4 places, then to 2; NULL if malformed."""
    four = parse_decimal(c, 5, 4)
    return four.cast("decimal(5,2)")


def or_zero_if_blank(raw, parsed: Column, type_name: str) -> Column:
    """A blank measure counts as zero; other text keeps its parsed value."""
    return F.when(is_blank(raw), F.lit(0).cast(type_name)).otherwise(parsed)
