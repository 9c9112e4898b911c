"""Raw and silver table sets, and the storage primitives they use.

Raw tables keep the export's Portuguese column names, with ids as integers and
money and dates still as text. Silver tables use English names and typed
columns. Both are stored as Parquet folders, one per table, under a root path.
"""

from __future__ import annotations

import functools
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.roles import resolve_columns

RAW_CUSTOMERS = "clientes"
RAW_ORDERS = "pedidos"
RAW_PRODUCTS = "produtos"
RAW_ITEMS = "itens_pedido"
RAW_TABLE_NAMES = (RAW_CUSTOMERS, RAW_ORDERS, RAW_PRODUCTS, RAW_ITEMS)

RAW_SCHEMAS: dict[str, T.StructType] = {
    RAW_CUSTOMERS: T.StructType([
        T.StructField("id_cliente", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("data_cadastro", T.StringType()),
    ]),
    RAW_ORDERS: T.StructType([
        T.StructField("id_pedido", T.LongType()),
        T.StructField("id_cliente", T.LongType()),
        T.StructField("data_pedido", T.StringType()),
        T.StructField("valor_total", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
    RAW_PRODUCTS: T.StructType([
        T.StructField("id_produto", T.LongType()),
        T.StructField("nome_produto", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("preco", T.StringType()),
    ]),
    RAW_ITEMS: T.StructType([
        T.StructField("id_pedido", T.LongType()),
        T.StructField("id_produto", T.LongType()),
        T.StructField("quantidade", T.LongType()),
        T.StructField("preco_unitario", T.StringType()),
    ]),
}

SILVER_CUSTOMERS = "customers"
SILVER_ORDERS = "orders"
SILVER_PRODUCTS = "products"
SILVER_ITEMS = "order_items"
SILVER_TABLE_NAMES = (SILVER_CUSTOMERS, SILVER_ORDERS, SILVER_PRODUCTS, SILVER_ITEMS)

MONEY = T.DecimalType(18, 4)
SILVER_SCHEMAS: dict[str, T.StructType] = {
    SILVER_CUSTOMERS: T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]),
    SILVER_ORDERS: T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
        T.StructField("order_total", MONEY),
        T.StructField("status", T.StringType()),
    ]),
    SILVER_PRODUCTS: T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
    ]),
    SILVER_ITEMS: T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]),
}


@dataclass(frozen=True)
class RawTables:
    """The four raw order tables, as exported."""

    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {RAW_CUSTOMERS: self.customers, RAW_ORDERS: self.orders,
                RAW_PRODUCTS: self.products, RAW_ITEMS: self.items}


@dataclass(frozen=True)
class SilverTables:
    """The four cleaned tables that the analyses read."""

    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {SILVER_CUSTOMERS: self.customers, SILVER_ORDERS: self.orders,
                SILVER_PRODUCTS: self.products, SILVER_ITEMS: self.items}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``; a ``.parquet`` folder or file wins."""
    spark = SparkSession.active()
    plain = f"{root.rstrip('/')}/{name}"
    with_suffix = f"{plain}.parquet"
    return with_suffix if _exists(spark, with_suffix) else stored_path(spark, plain)


def read_raw_tables(spark: SparkSession, root: str) -> RawTables:
    """Read the four raw tables stored under ``root`` (Parquet, one per table).

    Alternative column names are accepted for the analysis roles. Columns are
    selected in their raw order; extra columns are left out and absent ones are
    NULL.
    """
    frames = {}
    for name in RAW_TABLE_NAMES:
        df = resolve_columns(spark.read.parquet(table_path(root, name)))
        frames[name] = df.select(*[
            (df[f.name] if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMAS[name].fields])
    return RawTables(frames[RAW_CUSTOMERS], frames[RAW_ORDERS], frames[RAW_PRODUCTS], frames[RAW_ITEMS])


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``; plans over it still compose."""
    return spark.createDataFrame([], schema)


@functools.lru_cache(maxsize=16)
def _java_class(jvm, name: str):
    """A Java class; finding one by name asks the JVM about each part of the name."""
    return functools.reduce(getattr, name.split("."), jvm)


def _fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_and_path(spark, path)
    return bool(fs.exists(hadoop_path))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the version folders under ``path``, oldest first, unfinished ones included."""
    fs, folder = _fs_and_path(spark, path)
    if not fs.exists(folder):
        return []
    named = _java_class(spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobFilter")("version-*")
    return _names(spark, fs.listStatus(folder, named))


def _names(spark: SparkSession, listed) -> list[str]:
    """Sorted version names among listed files, brought over from the JVM in one piece."""
    jvm = spark.sparkContext._jvm
    paths = _java_class(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        _java_class(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(listed))
    return sorted(re.findall(r"/(version-\d+-[0-9a-f]{12})(?=[,}])", paths))


def stored_path(spark: SparkSession, path: str) -> str:
    """Where the rows of the table at ``path`` are: its newest complete version, or ``path`` if it has none."""
    for name in reversed(_versions(spark, path)):
        version = f"{path.rstrip('/')}/{name}"
        if _exists(spark, f"{version}/_SUCCESS"):
            return version
    return path


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the Parquet table at ``path``; one without files, or a missing one, is empty with ``schema``.

    A table that exists but cannot be read raises, so corruption stays visible.
    """
    path = stored_path(spark, path)
    if not _exists(spark, path):
        return empty_table(spark, schema)
    fs, hadoop_path = _fs_and_path(spark, path)
    if fs.getContentSummary(hadoop_path).getLength() == 0:
        return empty_table(spark, schema)
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_silver_tables(spark: SparkSession, root: str) -> SilverTables:
    """Read the four silver tables under ``root``; a missing one is empty but typed."""
    frames = {name: read_table_or_empty(spark, f"{root.rstrip('/')}/{name}", SILVER_SCHEMAS[name])
              for name in SILVER_TABLE_NAMES}
    return SilverTables(frames[SILVER_CUSTOMERS], frames[SILVER_ORDERS],
                        frames[SILVER_PRODUCTS], frames[SILVER_ITEMS])


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name; missing ones become NULL."""
    extra = set(df.columns) - {f.name for f in schema.fields}
    if extra:
        raise ValueError(f"columns not in the stored table: {sorted(extra)}")
    return df.select(*[
        (df[f.name] if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of the table at ``path``."""
    number = max((int(name.split("-")[1]) for name in _versions(spark, path)), default=0) + 1
    return f"{path.rstrip('/')}/version-{number:08d}-{uuid.uuid4().hex[:12]}"


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the table that :func:`write_table` stored at ``path``."""
    return spark.read.parquet(stored_path(spark, path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Store ``df`` as Parquet under ``path``, to be read with :func:`read_stored`; the folder with its rows.

    ``overwrite`` replaces schema and rows: it writes a new version folder, which
    counts from the moment Spark marks it complete. Until then, and for good if
    the job fails or is stopped, the previous version is the table. Older
    versions stay, as running readers may still use them;
    :class:`basketry.sources.versions.VersionedTables` removes them.
    ``append`` adds to the current version and aligns ``df`` to the stored schema
    by column name, so columns it lacks become NULL and the schema does not change.
    """
    spark = df.sparkSession
    if mode == "append":
        current = stored_path(spark, path)
        if _exists(spark, current):
            df = align_to_schema(df, spark.read.parquet(current).schema)
        df.write.mode("append").parquet(current)
        return current
    if mode != "overwrite":
        raise ValueError(f"unknown write mode: {mode}")
    incoming = new_version(spark, path)
    try:
        df.write.mode("errorifexists").parquet(incoming)
    except Exception:
        fs, staged = _fs_and_path(spark, incoming)
        fs.delete(staged, True)
        raise
    return incoming
