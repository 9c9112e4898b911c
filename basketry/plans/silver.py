"""Silver jobs: audit the raw tables, clean them, store the silver tables.

Each function of ``(spark, root)`` reads the raw tables under ``root`` and
returns a lazy DataFrame; :func:`build_silver_tables` also stores tables.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.config import scratch_dir
from basketry.functions.dates import parse_date_text
from basketry.functions.numbers import parse_money
from basketry.functions.text import repair_text
from basketry.operators import cleaning, integrity, quarantine
from basketry.sources.tables import (
    SILVER_SCHEMAS,
    RawTables,
    SilverTables,
    read_raw_tables,
    read_stored,
    write_table,
)

# Registration date given to placeholder customers, fixed so that reruns and
# reports are repeatable.
REPORT_AS_OF = dt.date(2030, 1, 1)


def build_silver(raw: RawTables, as_of: dt.date = REPORT_AS_OF) -> SilverTables:
    """The four silver tables as lazy plans over the raw tables."""
    return SilverTables(
        customers=cleaning.silver_customers(raw.customers, raw.orders, as_of),
        orders=cleaning.silver_orders(raw.orders),
        products=cleaning.silver_products(raw.products),
        items=cleaning.silver_order_items(raw.items),
    )


def silver_from_root(spark: SparkSession, root: str, as_of: dt.date = REPORT_AS_OF) -> SilverTables:
    return build_silver(read_raw_tables(spark, root), as_of)


def store_silver_tables(spark: SparkSession, raw: RawTables, silver_root: str,
                        as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Audit, clean and store; return ``table_name, rows, columns`` per stored table.

    The orphan audit runs first and is stored beside the silver tables. Raw
    tables are only read, so a rerun reports the same orphans and stores the
    same silver tables.
    """
    root = silver_root.rstrip("/")
    write_table(integrity.orphan_report(raw), f"{root}/_orphan_report")
    silver = build_silver(raw, as_of)
    for name, df in silver.as_dict().items():
        write_table(df, f"{root}/{name}")
    parts = [
        read_stored(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows", F.lit(len(SILVER_SCHEMAS[name].fields)).alias("columns"))
        for name in silver.as_dict()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_silver_tables_at(spark: SparkSession, raw_root: str, silver_root: str,
                           as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Read the raw tables under ``raw_root`` and store silver under ``silver_root``.

    All four raw tables are resolved before anything is written, so a missing
    one fails the job with nothing stored.
    """
    raw = read_raw_tables(spark, raw_root)
    return store_silver_tables(spark, raw, silver_root, as_of)


def build_silver_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the silver tables of ``root`` in a fresh scratch folder; report sizes."""
    return build_silver_tables_at(spark, root, scratch_dir(spark, "silver"))


# Per-column audits of the cleaning rules over the whole raw tables.

def _money_value(text):
    return parse_money(text).alias("value")


def _repaired_value(text):
    return repair_text(text).alias("repaired_text")


def _parsed_value(text):
    return parse_date_text(text).alias("parsed")


def coerce_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    parts = [cleaning.raw_text_values(raw.products, "preco", _money_value),
             cleaning.raw_text_values(raw.orders, "valor_total", _money_value),
             cleaning.raw_text_values(raw.items, "preco_unitario", _money_value)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def repair_text_columns(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return (cleaning.raw_text_values(raw.products, "nome_produto", _repaired_value)
            .unionByName(cleaning.raw_text_values(raw.products, "categoria", _repaired_value)))


def standardize_date_columns(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return (cleaning.raw_text_values(raw.customers, "data_cadastro", _parsed_value)
            .unionByName(cleaning.raw_text_values(raw.orders, "data_pedido", _parsed_value)))


def first_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return cleaning.first_order_per_customer(cleaning.silver_orders(raw.orders))


def reconcile_registration_dates(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    customers = integrity.backfill_unknown_customers(raw.customers, raw.orders, REPORT_AS_OF).select(
        F.col("id_cliente").alias("customer_id"),
        parse_date_text("data_cadastro").alias("registered_before"))
    firsts = cleaning.first_order_per_customer(cleaning.silver_orders(raw.orders))
    return cleaning.reconcile_registration_dates(customers, firsts).select(
        "customer_id", "registered_before", "registered_at")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.silver_products(read_raw_tables(spark, root).products)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.silver_orders(read_raw_tables(spark, root).orders)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return cleaning.silver_customers(raw.customers, raw.orders, REPORT_AS_OF)


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.silver_order_items(read_raw_tables(spark, root).items)


def orphan_products(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return integrity.orphan_count(raw.items, raw.products, "id_produto")


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return integrity.orphan_count(raw.items, raw.orders, "id_pedido")


def orphan_customers(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return integrity.orphan_count(raw.orders, raw.customers, "id_cliente")


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_report(read_raw_tables(spark, root))


def set_aside_bad_rows(raw: RawTables, root: str) -> DataFrame:
    """Store each raw table's bad rows whole under ``root``; ``(table_name, row_id, bad_columns)`` for all of them.

    ``row_id`` is the value of the table's first column.
    """
    listed = []
    for name, rows in quarantine.bad_rows(raw).items():
        write_table(rows, f"{root.rstrip('/')}/{name}")
        stored = read_stored(rows.sparkSession, f"{root.rstrip('/')}/{name}")
        listed.append(stored.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), "bad_columns"))
    return functools.reduce(DataFrame.unionByName, listed)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    return set_aside_bad_rows(read_raw_tables(spark, root), scratch_dir(spark, "quarantine"))


def missing_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return integrity.missing_keys(raw.orders, raw.customers, "id_cliente").select(
        F.col("id_cliente").alias("customer_id"))


def backfill_unknown_customers(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw_tables(spark, root)
    return integrity.backfill_unknown_customers(raw.customers, raw.orders, REPORT_AS_OF)
