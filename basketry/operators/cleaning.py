"""Cleaning jobs: raw tables to silver tables.

Each silver table is one narrow projection of its raw table, except customers,
which also need the placeholder backfill and the first order of each customer
(one aggregate over orders, partially combined before its shuffle).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import DEFAULT_DATE_FORMATS, DateFormat, parse_date_text
from basketry.functions.numbers import parse_money
from basketry.functions.text import MOJIBAKE_RULES, repair_text
from basketry.operators.integrity import backfill_unknown_customers

# Raw money columns per raw table, coerced to decimal(18,4).
MONEY_COLUMNS = {"produtos": "preco", "pedidos": "valor_total", "itens_pedido": "preco_unitario"}
# Raw text columns repaired for mis-decoded UTF-8 (only in products).
REPAIRED_COLUMNS = ("nome_produto", "categoria")
# Raw date columns.
DATE_COLUMNS = {"clientes": "data_cadastro", "pedidos": "data_pedido"}


def _carried(carry: Mapping[str, str] | None) -> list[Column]:
    """Raw columns to keep as they are, under new names."""
    return [F.col(raw).alias(name) for name, raw in (carry or {}).items()]


def silver_products(raw_products: DataFrame, rules: Sequence[tuple[str, str]] = MOJIBAKE_RULES,
                    carry: Mapping[str, str] | None = None) -> DataFrame:
    """One row per raw product row: repaired name and category, numeric price.

    ``carry`` maps names of further columns to the raw columns they copy.
    """
    return raw_products.select(
        F.col("id_produto").alias("product_id"),
        repair_text("nome_produto", rules).alias("product_name"),
        repair_text("categoria", rules).alias("category"),
        parse_money("preco").alias("price"),
        *_carried(carry),
    )


def silver_orders(raw_orders: DataFrame, formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
                  carry: Mapping[str, str] | None = None) -> DataFrame:
    """One row per raw order row: parsed date, numeric total, status text unchanged."""
    return raw_orders.select(
        F.col("id_pedido").alias("order_id"),
        F.col("id_cliente").alias("customer_id"),
        parse_date_text("data_pedido", formats).alias("ordered_at"),
        parse_money("valor_total").alias("order_total"),
        F.col("status"),
        *_carried(carry),
    )


def silver_order_items(raw_items: DataFrame, carry: Mapping[str, str] | None = None) -> DataFrame:
    """One row per raw line; orphan and repeated lines stay, quantity unchanged."""
    return raw_items.select(
        F.col("id_pedido").alias("order_id"),
        F.col("id_produto").alias("product_id"),
        F.col("quantidade").cast("bigint").alias("quantity"),
        parse_money("preco_unitario").alias("unit_price"),
        *_carried(carry),
    )


def first_order_per_customer(orders: DataFrame) -> DataFrame:
    """``(customer_id, first_order_at)``: each customer's earliest dated order.

    Takes silver orders. Status plays no part; NULL customers and undated
    orders are left out.
    """
    # min() skips NULL dates, so undated orders drop out in the aggregate
    # itself; filtering them first would evaluate the date parser twice.
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("ordered_at").alias("first_order_at"))
            .where(F.col("first_order_at").isNotNull()))


def reconcile_registration_dates(customers: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Add ``registered_at``: the earlier of ``registered_before`` and the first order.

    ``customers`` must carry ``customer_id`` and ``registered_before`` (the
    parsed registration date). A date only moves earlier or gets filled, and
    stays NULL when the customer has no dated order; ``least`` skips NULLs.
    Customers meet first orders by plain equality, so a NULL id has none.
    """
    joined = customers.join(first_orders, "customer_id", "left")
    return joined.withColumn("registered_at", F.least("registered_before", "first_order_at")).drop("first_order_at")


def silver_customers(raw_customers: DataFrame, raw_orders: DataFrame, as_of: dt.date,
                     formats: Sequence[DateFormat] = DEFAULT_DATE_FORMATS,
                     carry: Mapping[str, str] | None = None) -> DataFrame:
    """Customers plus placeholders for unknown ids, with corrected registration dates.

    Placeholders are added before the dates are reconciled, so they too move
    to their first order date. Name and state are kept as exported.
    """
    orders = silver_orders(raw_orders, formats)
    customer_keys = orders.select(F.col("customer_id").alias("id_cliente"))
    with_placeholders = backfill_unknown_customers(raw_customers, customer_keys, as_of)
    parsed = with_placeholders.select(
        F.col("id_cliente").alias("customer_id"),
        F.col("nome").alias("customer_name"),
        F.col("estado").alias("state"),
        parse_date_text("data_cadastro", formats).alias("registered_before"),
        *_carried(carry),
    )
    firsts = first_order_per_customer(orders)
    return (reconcile_registration_dates(parsed, firsts)
            .select("customer_id", "customer_name", "state", "registered_at", *(carry or {})))


def raw_text_values(table: DataFrame, column: str, value) -> DataFrame:
    """``(column_name, raw_text, <value>)`` per distinct raw text of ``column``.

    A tool for auditing a cleaning rule over a whole column: the distinct step
    is an aggregate, so each value is cleaned once however often it occurs.
    """
    distinct = table.select(F.col(column).cast("string").alias("raw_text")).distinct()
    return distinct.select(F.lit(column).alias("column_name"), "raw_text", value(F.col("raw_text")))
