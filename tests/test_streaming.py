"""Streaming ingest: restarts neither lose nor repeat files; trend follows late files.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from basketry.operators import fact as facts
from basketry.operators import filters, metrics
from basketry.plans.silver import build_silver
from basketry.sources.tables import read_stored
from basketry.streaming import exports as streams
from basketry.streaming.revenue import TREND

T0 = dt.datetime(2024, 3, 1)
ORDERS_A = "id_pedido,id_cliente,data_pedido,valor_total,status\n1,7,1/10/2024,10,Entregue\n2,7,2/10/2024,5,Entregue\n"
ITEMS_A = "id_pedido,id_produto,quantidade,preco_unitario\n1,100,2,5.00\n2,100,1,5.00\n"
LATE_ITEMS = "id_pedido,id_produto,quantidade,preco_unitario\n3,100,3,1.00\n"
LATE_ORDERS = "id_pedido,id_cliente,data_pedido,valor_total,status\n3,7,1/15/2024,3,Entregue\n"
PRODUCTS = "id_produto,nome_produto,categoria,preco\n100,Café,Bebidas,5\n"
CUSTOMERS = "id_cliente,nome,estado,data_cadastro\n7,Ana,SP,1/1/2024\n"


def _wave(spark, landing, rows):
    (spark.createDataFrame(rows, streams.EXPORT_FILE_SCHEMA).coalesce(1)
     .write.mode("append").parquet(landing))


def test_restart_and_redelivery(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    _wave(spark, landing, [("L1", "Pedidos.csv", ORDERS_A, T0), ("L1", "Itens_Pedido.csv", ITEMS_A, T0),
                           ("L1", "Produtos.csv", PRODUCTS, T0), ("L1", "Clientes.csv", CUSTOMERS, T0),
                           ("L1", "LEIA-ME.txt", "x", T0)])
    streams.start_monthly_revenue(streams.export_file_stream(spark, landing, 1), out, ck).awaitTermination()
    first = {r.month: (r.revenue, r.orders) for r in read_stored(spark, f"{out}/{TREND}").collect()}
    assert first == {dt.date(2024, 1, 1): (10, 1), dt.date(2024, 2, 1): (5, 1)}
    # A later wave: a re-delivery of an old file, a late file for January and a bad file.
    _wave(spark, landing, [("L1", "Itens_Pedido.csv", ITEMS_A, T0 + dt.timedelta(days=2)),
                           ("L2", "Itens_Pedido.csv", LATE_ITEMS, T0 + dt.timedelta(days=5)),
                           ("L2", "Pedidos.csv", LATE_ORDERS + "4,7,1/1/2024,1,Entregue,extra\n", T0)])
    _wave(spark, landing, [("L3", "Pedidos.csv", LATE_ORDERS, T0 + dt.timedelta(days=6))])
    streams.start_monthly_revenue(streams.export_file_stream(spark, landing, 1), out, ck).awaitTermination()
    summary = {r.table_name: (r.files, r.rows) for r in streams.ingest_summary(spark, out).collect()}
    assert summary == {"pedidos": (2, 3), "itens_pedido": (2, 3), "produtos": (1, 1), "clientes": (1, 1)}
    trend = {r.month: (r.revenue, r.orders) for r in read_stored(spark, f"{out}/{TREND}").collect()}
    assert trend == {dt.date(2024, 1, 1): (13, 2), dt.date(2024, 2, 1): (5, 1)}
    _expect_trend_of_all_files(spark, out)


def _expect_trend_of_all_files(spark, out):
    batch = metrics.monthly_trend(filters.filter_by_status(facts.fact_from_silver(
        build_silver(streams.stored_raw_tables(spark, out)))))
    assert sorted(tuple(r) for r in batch.select("month", "revenue", "orders").collect()) == sorted(
        tuple(r) for r in read_stored(spark, f"{out}/{TREND}").select("month", "revenue", "orders").collect())


def test_new_deliveries_take_back_what_old_ones_added(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    header = "id_pedido,id_produto,quantidade,preco_unitario\n"
    waves = [
        [("L1", "Pedidos.csv", ORDERS_A, T0), ("L1", "Itens_Pedido.csv", ITEMS_A, T0), ("L1", "Clientes.csv", CUSTOMERS, T0)],
        # A changed file, and a repeated product and customer, which repeat their lines.
        [("L1", "Itens_Pedido.csv", header + "1,100,9,5.00\n1,101,1,\n", T0 + dt.timedelta(2)),
         ("L2", "Produtos.csv", PRODUCTS + "100,Outro,Bebidas,6\n", T0)],
        [("L2", "Clientes.csv", CUSTOMERS, T0 + dt.timedelta(3)), ("L1", "Pedidos.csv", "late,older\n", T0 - dt.timedelta(1))],
        # A failed delivery withdraws the customers, and an order moves to another month.
        [("L2", "Clientes.csv", "", T0 + dt.timedelta(4)),
         ("L1", "Pedidos.csv", ORDERS_A.replace("1/10/2024", "5/10/2024"), T0 + dt.timedelta(5))],
        [("L3", "Itens_Pedido.csv", LATE_ITEMS, T0 + dt.timedelta(6)), ("L3", "Pedidos.csv", LATE_ORDERS, T0 + dt.timedelta(6))],
        # The catalogue alone comes again, without any order.
        [("L2", "Produtos.csv", PRODUCTS, T0 + dt.timedelta(7))],
    ]
    seen = []
    for wave in waves:
        _wave(spark, landing, wave)
        streams.start_monthly_revenue(streams.export_file_stream(spark, landing), out, ck).awaitTermination()
        _expect_trend_of_all_files(spark, out)
        seen.append({r.month.month: (r.revenue, r.orders) for r in read_stored(spark, f"{out}/{TREND}").collect()})
    assert seen == [{1: (10, 1), 2: (5, 1)}, {1: (90, 1)}, {1: (180, 1)}, {5: (90, 1)}, {5: (90, 1), 1: (6, 1)}, {5: (45, 1), 1: (3, 1)}]
