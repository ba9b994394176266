"""String expressions."""

from pyspark.sql import Column, functions as F

# Unicode-aware white space at either end of a string.
_OUTER_WS = r"(?U)^\s+|\s+$"

# Names and locations are matched under the root Unicode collation at primary
# strength: letter case and accents are ignored, everything else (blanks
# included) still separates values.
FOLD_COLLATION = "UNICODE_CI_AI"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(c, _OUTER_WS, "")


def fold(c: Column) -> Column:
    """The case- and accent-insensitive grouping key of a string."""
    return F.collate(c, FOLD_COLLATION)


def join_parts(*parts: Column) -> Column:
    """Rejoin the pieces of a field that an unquoted file split at its commas.

    Missing pieces are written as ``nan``, pieces are joined with ``', '`` and
    only the outer white space of the result is removed, so the pieces' own
    leading blanks stay.
    """
    return strip_ws(F.concat_ws(", ", *[F.coalesce(p, F.lit("nan")) for p in parts]))


def second_part(c: Column) -> Column:
    """Stripped second comma-separated part of a text, null when there is none."""
    pieces = F.split(c, ",")
    return F.when(F.size(pieces) >= 2, strip_ws(F.element_at(pieces, 2)))
