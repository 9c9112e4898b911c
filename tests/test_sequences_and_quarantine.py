"""Next-order rules, rule backtests and bad rows on hand-worked tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from basketry.operators import quarantine, sequences
from basketry.sources.tables import RAW_SCHEMAS, RawTables

FACT = "order_id bigint, customer_id bigint, ordered_at timestamp_ntz, product_name string"


def _day(n):
    return dt.datetime(2024, 6, 1) + dt.timedelta(n)


def test_next_orders_follow_by_date_then_id(spark, scratch):
    rows = [(1, 7, _day(0), "a"), (1, 7, _day(0), "a"), (2, 7, _day(1), "b"), (2, 7, _day(1), "a"),
            (4, 7, _day(1), None), (5, 7, _day(2), "b"),
            # Another customer takes the same steps; the order of two customers belongs to the earlier line's.
            (10, 8, _day(0), "a"), (11, 8, _day(3), "b"), (11, 7, _day(4), "a"), (12, None, _day(9), "a"), (13, 8, None, "a")]
    got = {tuple(r) for r in sequences.next_order_rules(spark.createDataFrame(rows, FACT)).collect()}
    # Steps from an order with a: 1 to 2, 2 to 4 and 10 to 11.
    assert got == {("a", "b", 2, 2 / 3 * 100), ("a", "a", 2, 2 / 3 * 100)}
    assert sequences.next_order_rules(spark.createDataFrame([], FACT)).collect() == []


def test_very_large_orders_give_every_pair(spark, scratch):
    rows = [(k, c, _day(k), f"p{i}") for c, orders in ((1, (1, 2)), (2, (3, 4))) for k in orders for i in range(70)]
    got = sequences.next_order_rules(spark.createDataFrame(rows, FACT)).collect()
    assert len({(r.antecedent, r.consequent) for r in got}) == len(got) == 70 * 70
    assert {tuple(r)[2:] for r in got} == {(2, 100.0)}


def test_old_rules_are_counted_in_later_baskets(spark, scratch):
    orders = [(1, 0, "ab"), (2, 0, "ab"), (3, 0, "cd"), (4, 0, "cd"), (5, 40, "abx"), (6, 40, "ax"), (7, 40, "b"), (8, 0, "a"), (8, 40, "bx")]
    rows = [(k, 1, _day(day), item) for k, day, items in orders for item in items] + [(9, 1, None, "a"), (9, 1, None, "b")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in
           sequences.backtest_rules(spark.createDataFrame(rows, FACT), dt.datetime(2024, 7, 1)).collect()}
    assert got == {("a", "b"): (100.0, 2, 1, 50.0), ("b", "a"): (100.0, 2, 1, 50.0),
                   ("c", "d"): (100.0, 0, 0, None), ("d", "c"): (100.0, 0, 0, None)}


def test_bad_rows_name_their_columns(spark):
    values = {
        "clientes": [(1, None, None, "1/2/2023"), (None, "x", "SP", "31/04/2024")],
        "pedidos": [(5, 1, "2024-01-01", "1.50", None), (5, 2, None, "abc", "x"), (None, None, "1/1/2024", "1", "x")],
        "produtos": [(3, None, None, "2"), (3, "p", "c", None)],
        "itens_pedido": [(5, 3, 0, "1"), (6, 4, None, "1"), (6, 4, None, "1"), (5, 3, 1, "R$ 1")],
    }
    frames = {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in values.items()}
    raw = RawTables(frames["clientes"], frames["pedidos"], frames["produtos"], frames["itens_pedido"])
    got = {name: sorted((tuple(r) for r in df.collect()), key=str) for name, df in quarantine.bad_rows(raw).items()}
    faults = {
        "clientes": [None, ["data_cadastro", "id_cliente"]],
        "pedidos": [None, ["data_pedido", "id_cliente", "valor_total"], ["id_cliente", "id_pedido"]],
        "produtos": [None, ["preco"]],
        "itens_pedido": [None, *[["id_pedido", "id_produto", "quantidade"]] * 2, ["preco_unitario"]],
    }
    assert got == {name: sorted(((*row, bad) for row, bad in zip(values[name], faults[name], strict=True) if bad), key=str)
                   for name in values}
