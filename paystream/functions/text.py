"""Text rules for raw CSV fields and memo tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the four C0 separators.
_SPACE = r"[\s\x1c-\x1f]"
STRIP_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+$"

# A numeric amount: a decimal or exponent literal, or nan/inf/infinity, with an optional sign.
NUMERIC_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"
_NAN_PATTERN = r"(?i)^[+-]?nan$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (tab, CR, space and Unicode spaces)."""
    return F.regexp_replace(c, STRIP_PATTERN, "")


def is_numeric_text(c: Column) -> Column:
    """Whether the text, stripped, is a numeric literal ('1_000', 'N/A' and '' are not)."""
    return strip_space(c).rlike(NUMERIC_PATTERN)


def numeric_value(c: Column) -> Column:
    """The double value of a numeric literal (see :func:`is_numeric_text`), else null."""
    s = strip_space(c)
    return (
        F.when(s.rlike(_NAN_PATTERN), F.lit(float("nan")))
        .when(s.rlike(NUMERIC_PATTERN), s.try_cast("double"))
    )


def space_tokens(c: Column) -> Column:
    """Split at every single space: tabs stay inside tokens, two spaces give an empty token."""
    return F.split(c, " ", -1)
