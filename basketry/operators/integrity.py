"""Referential-integrity audit and placeholder backfill.

No key is declared on the raw tables, so the audit counts the distinct child
keys that no parent row has. All of it is anti-joins: Spark shuffles (or, for
a small parent, broadcasts) by key and never materialises the outer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import RawTables

PLACEHOLDER_NAME = "Desconhecido"
PLACEHOLDER_STATE = "DC"


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Distinct non-null ``child_key`` values that equal no ``parent_key`` value.

    NULL keys are ignored on both sides, as SQL equality does.
    """
    parent_key = parent_key or child_key
    keys = child.select(F.col(child_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull())
    return keys.join(parents, "_key", "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """One row, ``orphan_keys``: how many distinct child keys have no parent."""
    return orphan_keys(child, parent, child_key, parent_key).agg(F.count(F.lit(1)).alias("orphan_keys"))


AUDITED_RELATIONSHIPS = (
    ("itens_pedido.id_produto -> produtos", "items", "products", "id_produto"),
    ("itens_pedido.id_pedido -> pedidos", "items", "orders", "id_pedido"),
    ("pedidos.id_cliente -> clientes", "orders", "customers", "id_cliente"),
)


def orphan_report(raw: RawTables) -> DataFrame:
    """``(relationship, orphan_keys)`` for the three audited foreign keys.

    The audit only reads, so it gives the same rows before and after cleaning.
    """
    parts = [
        orphan_count(getattr(raw, child), getattr(raw, parent), key)
        .select(F.lit(name).alias("relationship"), F.col("orphan_keys"))
        for name, child, parent, key in AUDITED_RELATIONSHIPS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of ``child`` absent from ``parent``, NULL as one value.

    Unlike :func:`orphan_keys`, NULL matches NULL, so NULL is listed only when
    the child has it and the parent does not. The join is null-safe, which
    Spark plans as an equi-join on (coalesced key, is-null flag).
    """
    keys = child.select(key).distinct()
    parents = parent.select(key).distinct()
    return keys.join(parents, keys[key].eqNullSafe(parents[key]), "left_anti")


def backfill_unknown_customers(customers: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Raw customers plus one placeholder row per customer id that orders use but customers lack.

    Placeholders are named 'Desconhecido', state 'DC', registered on ``as_of``
    written as zero-padded month/day/year text. Existing rows are unchanged.
    Because missing keys are found null-safely, running this again on its own
    output adds nothing, so there is never a second NULL-id placeholder.
    """
    missing = missing_keys(orders.select("id_cliente"), customers.select("id_cliente"), "id_cliente")
    placeholders = missing.select(
        F.col("id_cliente").cast("bigint").alias("id_cliente"),
        F.lit(PLACEHOLDER_NAME).alias("nome"),
        F.lit(PLACEHOLDER_STATE).alias("estado"),
        F.lit(as_of.strftime("%m/%d/%Y")).alias("data_cadastro"),
    )
    return customers.unionByName(placeholders, allowMissingColumns=True)
