"""Money text to decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.text import strip_space

MONEY_TYPE = "decimal(18,4)"

# A plain number: optional sign, digits with '.' as the decimal point and an
# optional exponent. Decimal commas, currency signs, 'NaN', 'inf' and suffixes
# such as '1d' do not match.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_money(col: Column | str) -> Column:
    """Parse money text into ``decimal(18,4)``, rounding half up.

    Surrounding white space is ignored; anything that is not a plain number,
    and any value too large for the type, becomes NULL. Money is kept decimal
    so that sums are exact and independent of partitioning.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    # Most values are already clean; only the rest pay for the Unicode strip.
    clean = c.rlike(PLAIN_NUMBER)
    text = F.when(clean, c).otherwise(strip_space(c))
    return F.when(clean | text.rlike(PLAIN_NUMBER), text.try_cast(MONEY_TYPE)).cast(MONEY_TYPE)
