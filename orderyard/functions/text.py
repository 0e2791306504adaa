"""Blank handling and width checks on text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for NULL and for text made only of spaces (including '')."""
    c = as_col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_to_null(c) -> Column:
    """Blank text becomes NULL; any other text is kept exactly, spaces included."""
    c = as_col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def too_wide(c, width: int) -> Column:
    """True when a non-NULL value holds more than `width` characters."""
    return F.coalesce(F.char_length(as_col(c)) > F.lit(width), F.lit(False))


def strip_quotes(c) -> Column:
    """Remove every double-quote character, keeping all others."""
    return F.translate(as_col(c), '"', "")


def failed_labels(checks: list[tuple[Column, str]]) -> Column:
    """The labels of all checks that hold, '; '-separated; '' when none does."""
    labels = F.array(*[F.when(cond, F.lit(label)) for cond, label in checks])
    return F.array_join(F.filter(labels, lambda label: label.isNotNull()), "; ")
