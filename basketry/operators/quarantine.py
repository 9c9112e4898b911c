"""Raw rows that cleaning would silently patch or lose, with the columns at fault."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import parse_date_text
from basketry.functions.numbers import parse_money
from basketry.operators.cleaning import DATE_COLUMNS, MONEY_COLUMNS
from basketry.operators.integrity import AUDITED_RELATIONSHIPS, orphan_keys
from basketry.sources.tables import RawTables

REQUIRED_COLUMNS = ("id_cliente", "id_pedido", "id_produto", "quantidade")


def bad_rows(raw: RawTables) -> dict[str, DataFrame]:
    """For each raw table, its rows with a value at fault, whole, and ``bad_columns`` in code-point order.

    At fault are missing ids and quantities, ids that the parent table lacks, and
    money and dates that cannot be read. Only the distinct orphan keys are
    joined to the rows, not whole parent tables.
    """
    found = {}
    for name, df in raw.as_dict().items():
        faults = {c: F.col(c).isNull() for c in df.columns if c in REQUIRED_COLUMNS}
        if name in MONEY_COLUMNS:
            faults[MONEY_COLUMNS[name]] = parse_money(MONEY_COLUMNS[name]).isNull()
        if name in DATE_COLUMNS:
            faults[DATE_COLUMNS[name]] = parse_date_text(DATE_COLUMNS[name]).isNull()
        rows = df
        for _, child, parent, key in AUDITED_RELATIONSHIPS:
            if getattr(raw, child) is df:
                orphans = orphan_keys(df, getattr(raw, parent), key).select(F.col("_key").alias(f"_orphan_{key}"))
                rows = rows.join(orphans, F.col(key) == F.col(f"_orphan_{key}"), "left")
                faults[key] |= F.col(f"_orphan_{key}").isNotNull()
        named = F.array_compact(F.array(*[F.when(faults[c], F.lit(c)) for c in sorted(faults)]))
        found[name] = rows.select(*df.columns, named.alias("bad_columns")).where(F.size("bad_columns") > 0)
    return found
