"""Analysis roles and the candidate column names that can play them.

Export files do not always use the same names: a role is played by the first
candidate present in a file's header, and renaming it to the role's first
candidate gives the standard name used downstream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Role -> candidate column names, in order of preference.
ROLE_CANDIDATES: dict[str, tuple[str, ...]] = {
    "item": ("nome_produto", "produto", "descricao"),
    "status": ("status", "status_pedido", "situacao", "estado_pedido"),
    "state": ("estado", "uf"),
    "category": ("categoria", "segmento"),
    "order_date": ("data_pedido", "data_compra"),
}


def role_column(header: Column, candidates: Sequence[str]) -> Column:
    """The first of ``candidates`` present in the ``header`` array, else NULL."""
    out = F.lit(None).cast("string")
    for name in reversed(candidates):
        out = F.when(F.array_contains(header, F.lit(name)), F.lit(name)).otherwise(out)
    return out


def resolve_columns(df: DataFrame, roles: Mapping[str, Sequence[str]] = ROLE_CANDIDATES) -> DataFrame:
    """Rename, for each role, the first present candidate to the role's standard name.

    Runs no job: it only inspects ``df.columns``. A role with no candidate
    present is left alone; a standard name already present is kept as is.
    """
    renames = {}
    for candidates in roles.values():
        found = next((c for c in candidates if c in df.columns), None)
        if found is not None and found != candidates[0]:
            renames[found] = candidates[0]
    return df.withColumnsRenamed(renames) if renames else df
