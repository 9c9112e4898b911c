"""A small hand-built order data set whose results are worked out by hand.

Customers: a valid date, a date after the first order, and an impossible date
with and without orders. Orders: a padded status, a bad total, an unknown
customer with an ISO date, no date, and no status. Products: mis-encoded text
and a bad price. Lines: a bad price, an unknown product, a repeated line and
an unknown order.

Every row is made up for the tests; the mis-encoded names are corrupted on
purpose.
"""

CUSTOMERS = [
    (1, "Iris", "SP", "1/5/2023"),
    (2, "Otto", "RJ", "6/1/2024"),
    (3, "Noa", "MG", "31/04/2024"),
    (4, "Teo", "SP", "31/04/2024"),
]
ORDERS = [
    (10, 1, "1/10/2024", "30.00", "Entregue"),
    (11, 2, "1/20/2024", "25.00", " Entregue "),
    (12, 3, "2/3/2024", "abc", "Cancelado"),
    (13, 9, "2024-04-15", "15.00", "Entregue"),
    (14, 1, None, "10.00", "Entregue"),
    (15, 2, "4/20/2024", "15.00", None),
]
PRODUCTS = [
    (100, "CafÃ©", "Bebidas", "10.00"),
    (101, "ChÃ¡", "Bebidas", "5.00"),
    (102, "Bolo", "PromoÃ§Ã£o", "x"),
]
ITEMS = [
    (10, 100, 1, "10.00"),
    (10, 101, 1, "5.00"),
    (10, 102, 1, "15.00"),
    (11, 100, 2, "10.00"),
    (11, 101, 1, "5.00"),
    (12, 100, 1, "10.00"),
    (12, 102, 1, "oops"),
    (13, 101, 1, "5.00"),
    (13, 999, 1, "10.00"),
    (14, 100, 1, "5.00"),
    (14, 100, 1, "5.00"),
    (15, 100, 1, "10.00"),
    (15, 101, 1, "5.00"),
    (77, 100, 1, "10.00"),
]
TABLES = {"clientes": CUSTOMERS, "pedidos": ORDERS, "produtos": PRODUCTS, "itens_pedido": ITEMS}
