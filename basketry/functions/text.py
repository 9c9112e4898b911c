"""Text expressions: mojibake repair and Unicode-aware white space stripping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements for UTF-8 text that was decoded as Latin-1, applied in this
# order; the last rule is deliberately lossy (a correct "SÃO" becomes "SáO").
MOJIBAKE_RULES: tuple[tuple[str, str], ...] = (
    ("Ã§Ã£", "çã"),
    ("Ã´", "ô"),
    ("Ã¡", "á"),
    ("Ã©", "é"),
    ("Ã", "á"),
)

# Leading or trailing runs of any Unicode white space (tabs and no-break
# spaces included); Spark's trim() only removes the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def repair_text(col: Column | str, rules: Sequence[tuple[str, str]] = MOJIBAKE_RULES) -> Column:
    """Apply ``rules`` (bad, good) in order, each to every occurrence.

    NULL stays NULL and text without any bad sequence is unchanged.
    """
    out = F.col(col) if isinstance(col, str) else col
    for bad, good in rules:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")
