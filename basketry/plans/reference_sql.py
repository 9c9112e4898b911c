"""Reference SQL (DuckDB dialect) for the silver and analysis jobs.

Each constant is one self-contained query over the raw tables registered as
views ``clientes``, ``pedidos``, ``produtos`` and ``itens_pedido``. They restate
the jobs' definitions in plain SQL, with a self-join for pair counting and a
window for ranking, and serve as an independent check of the Spark plans on
small data.
"""

from __future__ import annotations

# White space as Unicode defines it, for DuckDB's RE2 engine.
_WS = r"[\s\x0b\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _money(x: str) -> str:
    t = _strip(f"CAST({x} AS VARCHAR)")
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,4)) END)")


def _repair(x: str) -> str:
    return (f"replace(replace(replace(replace(replace({x}, 'Ã§Ã£', 'çã'), 'Ã´', 'ô'), "
            f"'Ã¡', 'á'), 'Ã©', 'é'), 'Ã', 'á')")


_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})( (\d{2}):(\d{2}):(\d{2}))?$"


def _date(x: str) -> str:
    def grp(rx: str, g: int) -> str:
        return f"TRY_CAST(NULLIF(regexp_extract({x}, '{rx}', {g}), '') AS BIGINT)"

    mdy = (f"CASE WHEN regexp_matches({x}, '{_SLASH}') THEN try(make_timestamp("
           f"{grp(_SLASH, 3)}, {grp(_SLASH, 1)}, {grp(_SLASH, 2)}, 0, 0, 0)) END")
    sec = f"coalesce({grp(_ISO, 7)}, 0)"
    iso = (f"CASE WHEN regexp_matches({x}, '{_ISO}') AND {sec} < 60 THEN try(make_timestamp("
           f"{grp(_ISO, 1)}, {grp(_ISO, 2)}, {grp(_ISO, 3)}, coalesce({grp(_ISO, 5)}, 0), "
           f"coalesce({grp(_ISO, 6)}, 0), {sec})) END")
    dmy = (f"CASE WHEN regexp_matches({x}, '{_SLASH}') THEN try(make_timestamp("
           f"{grp(_SLASH, 3)}, {grp(_SLASH, 2)}, {grp(_SLASH, 1)}, 0, 0, 0)) END")
    return f"CAST(coalesce({mdy}, {iso}, {dmy}) AS TIMESTAMP)"


# Silver tables and the order-line fact, shared by the queries below.
SILVER_AND_FACT_CTES = f"""
WITH
silver_products AS (
  SELECT id_produto AS product_id, {_repair('nome_produto')} AS product_name,
         {_repair('categoria')} AS category, {_money('preco')} AS price
  FROM produtos),
silver_orders AS (
  SELECT id_pedido AS order_id, id_cliente AS customer_id, {_date('data_pedido')} AS ordered_at,
         {_money('valor_total')} AS order_total, status
  FROM pedidos),
silver_items AS (
  SELECT id_pedido AS order_id, id_produto AS product_id, CAST(quantidade AS BIGINT) AS quantity,
         {_money('preco_unitario')} AS unit_price
  FROM itens_pedido),
missing_keys AS (
  SELECT DISTINCT p.id_cliente FROM pedidos p
  WHERE NOT EXISTS (SELECT 1 FROM clientes c WHERE c.id_cliente IS NOT DISTINCT FROM p.id_cliente)),
backfilled AS (
  SELECT id_cliente, nome, estado, data_cadastro FROM clientes
  UNION ALL
  SELECT id_cliente, 'Desconhecido', 'DC', '01/01/2030' FROM missing_keys),
first_orders AS (
  SELECT customer_id, min(ordered_at) AS first_order_at FROM silver_orders
  WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY customer_id),
reconciled AS (
  SELECT b.id_cliente AS customer_id, b.nome AS customer_name, b.estado AS state,
         b.registered_before,
         CASE WHEN b.registered_before IS NULL THEN f.first_order_at
              WHEN f.first_order_at IS NULL THEN b.registered_before
              ELSE least(b.registered_before, f.first_order_at) END AS registered_at
  FROM (SELECT *, {_date('data_cadastro')} AS registered_before FROM backfilled) b
  LEFT JOIN first_orders f ON b.id_cliente = f.customer_id),
silver_customers AS (
  SELECT customer_id, customer_name, state, registered_at FROM reconciled),
joined AS (
  SELECT i.order_id, i.product_id, i.quantity, i.unit_price, o.customer_id, o.ordered_at,
         o.order_total, o.status
  FROM silver_items i JOIN silver_orders o ON i.order_id = o.order_id),
widened AS (
  SELECT j.*, p.product_name, p.category, p.price, c.customer_name, c.state, c.registered_at
  FROM joined j
  LEFT JOIN silver_products p ON j.product_id = p.product_id
  LEFT JOIN silver_customers c ON j.customer_id IS NOT DISTINCT FROM c.customer_id),
zero_filled AS (
  SELECT order_id, product_id, coalesce(quantity, 0) AS quantity,
         coalesce(unit_price, CAST(0 AS DECIMAL(18,4))) AS unit_price, customer_id, ordered_at,
         coalesce(order_total, CAST(0 AS DECIMAL(18,4))) AS order_total, status, product_name,
         category, price, customer_name, state, registered_at
  FROM widened),
fact AS (
  SELECT *, CAST(quantity * unit_price AS DECIMAL(38,4)) AS line_revenue FROM zero_filled),
default_fact AS (SELECT * FROM fact WHERE status IS NOT NULL)
"""

FACT_COLUMNS_SQL = ("order_id, product_id, quantity, unit_price, customer_id, ordered_at, order_total, "
                    "status, product_name, category, price, customer_name, state, registered_at, line_revenue")


def _kpis(source: str, group: str = "") -> str:
    sel = f"{group}, " if group else ""
    grp = f"GROUP BY {group}" if group else ""
    return f"""
  SELECT {sel}count(DISTINCT order_id) AS order_count, count(*) AS line_count,
         CAST(coalesce(sum(line_revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
         coalesce(CAST(coalesce(sum(line_revenue), 0) AS DOUBLE) / nullif(count(DISTINCT order_id), 0), 0.0) AS average_ticket,
         coalesce(CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT order_id), 0), 0.0) AS lines_per_basket
  FROM {source} {grp}"""


def _rules(source: str, item: str = "product_name", group: str = "", min_support: int = 2) -> str:
    """CTEs ``mi`` (multi-item basket members), ``n``, ``f``, ``pairs`` and ``rules``."""
    g = f"{group}, " if group else ""
    on_g = f" AND a.{group} IS NOT DISTINCT FROM b.{group}" if group else ""
    return f""",
oi AS (SELECT DISTINCT {g}order_id, {item} AS item FROM {source} WHERE {item} IS NOT NULL),
sizes AS (SELECT {g}order_id, count(*) AS k FROM oi GROUP BY {g}order_id),
mi AS (SELECT oi.* FROM oi JOIN sizes USING ({g}order_id) WHERE sizes.k >= 2),
n AS (SELECT {g}count(DISTINCT order_id) AS n FROM mi {'GROUP BY ' + group if group else ''}),
f AS (SELECT {g}item, count(*) AS basket_count FROM mi GROUP BY {g}item),
pairs AS (
  SELECT {'a.' + group + ', ' if group else ''}a.item AS item_a, b.item AS item_b, count(*) AS pair_count
  FROM mi a JOIN mi b ON a.order_id = b.order_id AND a.item < b.item{on_g}
  GROUP BY {'a.' + group + ', ' if group else ''}a.item, b.item),
directed AS (
  SELECT {g}item_a AS antecedent, item_b AS consequent, pair_count FROM pairs WHERE pair_count >= {min_support}
  UNION ALL
  SELECT {g}item_b AS antecedent, item_a AS consequent, pair_count FROM pairs WHERE pair_count >= {min_support}),
rules AS (
  SELECT {'d.' + group + ', ' if group else ''}d.antecedent, d.consequent, d.pair_count,
         CAST(d.pair_count AS DOUBLE) / n.n * 100 AS support_pct,
         CAST(d.pair_count AS DOUBLE) / f.basket_count * 100 AS confidence_pct,
         f.basket_count
  FROM directed d
  JOIN f ON d.antecedent = f.item{' AND d.' + group + ' = f.' + group if group else ''}
  JOIN n ON {'d.' + group + ' = n.' + group if group else 'TRUE'}),
ranked AS (
  SELECT *, row_number() OVER ({'PARTITION BY ' + group + ' ' if group else ''}ORDER BY CAST(pair_count AS DOUBLE) / basket_count DESC,
         antecedent, consequent) AS rank
  FROM rules)
"""


def _raw_values(table: str, column: str, value, alias: str) -> str:
    return (f"SELECT '{column}' AS column_name, raw_text, {value('raw_text')} AS {alias} "
            f"FROM (SELECT DISTINCT CAST({column} AS VARCHAR) AS raw_text FROM {table})")


COERCE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    _raw_values(t, c, _money, "value")
    for t, c in (("produtos", "preco"), ("pedidos", "valor_total"), ("itens_pedido", "preco_unitario")))

REPAIR_TEXT_COLUMNS_SQL = " UNION ALL ".join(
    _raw_values("produtos", c, _repair, "repaired_text") for c in ("nome_produto", "categoria"))

STANDARDIZE_DATE_COLUMNS_SQL = " UNION ALL ".join(
    _raw_values(t, c, _date, "parsed") for t, c in (("clientes", "data_cadastro"), ("pedidos", "data_pedido")))


def _orphans(child: str, parent: str, key: str) -> str:
    return (f"SELECT count(DISTINCT c.{key}) AS orphan_keys FROM {child} c "
            f"LEFT JOIN {parent} p ON c.{key} = p.{key} WHERE c.{key} IS NOT NULL AND p.{key} IS NULL")


ORPHAN_PRODUCTS_SQL = _orphans("itens_pedido", "produtos", "id_produto")
ORPHAN_ORDERS_SQL = _orphans("itens_pedido", "pedidos", "id_pedido")
ORPHAN_CUSTOMERS_SQL = _orphans("pedidos", "clientes", "id_cliente")
ORPHAN_REPORT_SQL = (
    f"SELECT 'itens_pedido.id_produto -> produtos' AS relationship, * FROM ({ORPHAN_PRODUCTS_SQL}) "
    f"UNION ALL SELECT 'itens_pedido.id_pedido -> pedidos', * FROM ({ORPHAN_ORDERS_SQL}) "
    f"UNION ALL SELECT 'pedidos.id_cliente -> clientes', * FROM ({ORPHAN_CUSTOMERS_SQL})")

S = SILVER_AND_FACT_CTES
MISSING_CUSTOMER_KEYS_SQL = S + "SELECT id_cliente AS customer_id FROM missing_keys"
BACKFILL_UNKNOWN_CUSTOMERS_SQL = S + "SELECT * FROM backfilled"
FIRST_ORDER_PER_CUSTOMER_SQL = S + "SELECT * FROM first_orders"
RECONCILE_REGISTRATION_DATES_SQL = S + "SELECT customer_id, registered_before, registered_at FROM reconciled"
SILVER_PRODUCTS_SQL = S + "SELECT * FROM silver_products"
SILVER_ORDERS_SQL = S + "SELECT * FROM silver_orders"
SILVER_CUSTOMERS_SQL = S + "SELECT * FROM silver_customers"
SILVER_ORDER_ITEMS_SQL = S + "SELECT * FROM silver_items"
JOIN_ITEMS_ORDERS_SQL = S + "SELECT * FROM joined"
ENRICH_PRODUCTS_SQL = S + ("SELECT j.*, p.product_name, p.category, p.price FROM joined j "
                           "LEFT JOIN silver_products p ON j.product_id = p.product_id")
ENRICH_CUSTOMERS_SQL = S + "SELECT * FROM widened"
ZERO_FILL_MEASURES_SQL = S + "SELECT * FROM zero_filled"
LINE_REVENUE_SQL = S + "SELECT order_id, product_id, quantity, unit_price, line_revenue FROM fact"
ORDER_LINE_FACT_SQL = S + f"SELECT {FACT_COLUMNS_SQL} FROM fact"
ORDER_MONTH_SQL = S + ("SELECT DISTINCT order_id, CAST(date_trunc('month', ordered_at) AS DATE) AS order_month "
                       "FROM fact WHERE ordered_at IS NOT NULL")
STATUS_VALUES_SQL = S + f"SELECT DISTINCT {_strip('status')} AS status FROM fact WHERE status IS NOT NULL"
FILTER_BY_STATUS_SQL = S + f"SELECT {FACT_COLUMNS_SQL} FROM default_fact"
FILTER_BY_STATE_SQL = S + f"SELECT {FACT_COLUMNS_SQL} FROM default_fact WHERE state IN ('SP', 'RJ')"
FILTER_BY_CATEGORY_SQL = S + f"SELECT {FACT_COLUMNS_SQL} FROM default_fact WHERE category IN ('Bebidas')"
APPLY_FILTERS_SQL = S + (f"SELECT {FACT_COLUMNS_SQL} FROM fact WHERE {_strip('status')} IN ('Entregue', 'Cancelado') "
                         "AND state IN ('SP') AND category IN ('Bebidas', 'Padaria')")
CASCADING_FACETS_SQL = S + ("SELECT DISTINCT 'state' AS facet, state AS value FROM default_fact WHERE state IS NOT NULL "
                            "UNION ALL SELECT DISTINCT 'category', category FROM default_fact "
                            "WHERE state IN ('SP') AND category IS NOT NULL")
KPI_SUMMARY_SQL = S + (f"SELECT 'default' AS selection, * FROM ({_kpis('default_fact')}) "
                       f"UNION ALL SELECT 'all', * FROM ({_kpis('fact')})")
_DEFAULT_KPIS = S + _kpis("default_fact")
KPIS_BY_STATE_SQL = S + _kpis("default_fact", "state")
KPIS_BY_CATEGORY_SQL = S + _kpis("default_fact", "category")


def _trend(source: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    return (f"SELECT {g}CAST(date_trunc('month', ordered_at) AS DATE) AS month, "
            f"CAST(sum(line_revenue) AS DECIMAL(38,4)) AS revenue, count(DISTINCT order_id) AS orders "
            f"FROM {source} WHERE ordered_at IS NOT NULL GROUP BY {g}month")


MONTHLY_REVENUE_TREND_SQL = S + _trend("default_fact")
MONTHLY_TREND_ALL_STATUSES_SQL = S + _trend("fact")
MONTHLY_TREND_BY_STATUS_SQL = S + _trend(
    f"(SELECT * REPLACE ({_strip('status')} AS status) FROM default_fact)", "status")


def _completeness(tables: list[tuple[str, str, list[str]]]) -> str:
    parts = []
    for name, source, cols in tables:
        nulls = " + ".join(f"count(*) - count({c})" for c in cols)
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows, CAST({nulls} AS BIGINT) AS null_cells, "
            f"100 - CAST({nulls} AS DOUBLE) / (count(*) * {len(cols)}) * 100 AS fill_rate_pct "
            f"FROM {source} HAVING count(*) > 0")
    return " UNION ALL ".join(parts)


TABLE_COMPLETENESS_SQL = S + _completeness([
    ("customers", "silver_customers", ["customer_id", "customer_name", "state", "registered_at"]),
    ("orders", "silver_orders", ["order_id", "customer_id", "ordered_at", "order_total", "status"]),
    ("products", "silver_products", ["product_id", "product_name", "category", "price"]),
    ("order_items", "silver_items", ["order_id", "product_id", "quantity", "unit_price"]),
])
RAW_TABLE_COMPLETENESS_SQL = _completeness([
    ("clientes", "clientes", ["id_cliente", "nome", "estado", "data_cadastro"]),
    ("pedidos", "pedidos", ["id_pedido", "id_cliente", "data_pedido", "valor_total", "status"]),
    ("produtos", "produtos", ["id_produto", "nome_produto", "categoria", "preco"]),
    ("itens_pedido", "itens_pedido", ["id_pedido", "id_produto", "quantidade", "preco_unitario"]),
])

_RULES = S + _rules("default_fact")
ORDER_BASKETS_SQL = S + ("SELECT order_id, coalesce(list_sort(list_distinct(list(product_name) "
                         "FILTER (WHERE product_name IS NOT NULL))), CAST([] AS VARCHAR[])) "
                         "AS items FROM default_fact GROUP BY order_id")
MULTI_ITEM_BASKETS_SQL = f"SELECT * FROM ({ORDER_BASKETS_SQL}) WHERE len(items) >= 2"
ITEM_FREQUENCIES_SQL = _RULES + "SELECT item, basket_count FROM f"
PAIR_FREQUENCIES_SQL = _RULES + "SELECT item_a, item_b, pair_count FROM pairs"
FREQUENT_PAIRS_SQL = _RULES + "SELECT item_a, item_b, pair_count FROM pairs WHERE pair_count >= 2"
ASSOCIATION_RULES_SQL = _RULES + "SELECT antecedent, consequent, pair_count, support_pct, confidence_pct FROM rules"
RANKED_RULES_SQL = _RULES + "SELECT rank, antecedent, consequent, pair_count, support_pct, confidence_pct FROM ranked"
CROSS_SELL_MATRIX_SQL = _RULES + ("SELECT rank, antecedent, consequent, pair_count, confidence_pct FROM ranked "
                                  "WHERE rank <= 30")
TOP_RULES_SQL = _RULES + "SELECT rank, antecedent, consequent, confidence_pct FROM ranked WHERE rank <= 10"
RULES_BY_PRODUCT_ID_SQL = S + _rules("default_fact", item="product_id") + (
    "SELECT rank, antecedent AS antecedent_id, consequent AS consequent_id, pair_count, support_pct, "
    "confidence_pct FROM ranked")
RULES_ALL_STATUSES_SQL = S + _rules("fact") + (
    "SELECT rank, antecedent, consequent, pair_count, support_pct, confidence_pct FROM ranked")
RULES_FOR_CATEGORY_SQL = S + _rules("(SELECT * FROM default_fact WHERE category IN ('Bebidas'))") + (
    "SELECT rank, antecedent, consequent, pair_count, support_pct, confidence_pct FROM ranked")
RULES_BY_STATE_SQL = S + _rules("(SELECT * FROM default_fact WHERE state IS NOT NULL)", group="state") + (
    "SELECT state, rank, antecedent, consequent, pair_count, support_pct, confidence_pct FROM ranked")

RULE_LIFT_SQL = _RULES + """
SELECT row_number() OVER (ORDER BY CAST(r.pair_count AS DOUBLE) / (r.basket_count * h.basket_count) DESC,
                          r.antecedent, r.consequent) AS lift_rank,
       r.antecedent, r.consequent, r.pair_count, r.confidence_pct,
       CAST(h.basket_count AS DOUBLE) / n.n * 100 AS consequent_share_pct,
       r.confidence_pct / (CAST(h.basket_count AS DOUBLE) / n.n * 100) AS lift
FROM rules r JOIN f h ON r.consequent = h.item JOIN n ON TRUE"""
BUNDLE_RULES_SQL = _RULES + """,
trios AS (
  SELECT a.item AS a, b.item AS b, c.item AS c, count(*) AS trio_count
  FROM mi a JOIN mi b ON a.order_id = b.order_id AND a.item < b.item
  JOIN mi c ON b.order_id = c.order_id AND b.item < c.item
  GROUP BY a.item, b.item, c.item),
kept AS (SELECT trios.*, n.n FROM trios JOIN n ON TRUE WHERE trio_count >= 2 AND trio_count * 2000 >= n.n),
turned AS (
  SELECT a AS antecedent_a, b AS antecedent_b, c AS consequent, trio_count, n FROM kept
  UNION ALL SELECT a, c, b, trio_count, n FROM kept
  UNION ALL SELECT b, c, a, trio_count, n FROM kept)
SELECT antecedent_a, antecedent_b, consequent, trio_count, CAST(trio_count AS DOUBLE) / n * 100 AS support_pct,
       CAST(trio_count AS DOUBLE) / pair_count * 100 AS confidence_pct
FROM turned JOIN pairs ON antecedent_a = item_a AND antecedent_b = item_b"""
CUSTOMER_SUGGESTIONS_SQL = _RULES + """,
latest AS (
  SELECT customer_id, order_id FROM default_fact WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at DESC, order_id DESC) = 1),
held AS (SELECT l.customer_id, oi.item FROM latest l JOIN oi USING (order_id)),
best AS (
  SELECT h.customer_id, r.* FROM held h JOIN ranked r ON h.item = r.antecedent
  WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.customer_id = h.customer_id AND o.item = r.consequent)
  QUALIFY row_number() OVER (PARTITION BY h.customer_id, r.consequent ORDER BY r.rank) = 1)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY rank) AS position,
       consequent AS suggestion, antecedent AS because_of, confidence_pct
FROM best QUALIFY position <= 10"""
ORDER_TOTAL_RECONCILIATION_SQL = S + """
SELECT o.order_id, o.order_total, coalesce(line_count, 0) AS line_count, coalesce(unpriced_lines, 0) AS unpriced_lines,
       CAST(coalesce(lines_total, 0) AS DECIMAL(38,4)) AS lines_total,
       CAST(o.order_total - coalesce(lines_total, 0) AS DECIMAL(38,4)) AS difference
FROM (SELECT DISTINCT order_id, order_total FROM silver_orders WHERE order_id IS NOT NULL) o
LEFT JOIN (SELECT order_id, count(*) AS line_count, count(*) - count(quantity * unit_price) AS unpriced_lines,
                  sum(quantity * unit_price) AS lines_total
           FROM silver_items GROUP BY order_id) i ON o.order_id = i.order_id"""
REPEAT_CUSTOMER_RATE_SQL = S + """
SELECT cohort_month, count(*) AS customers, count(*) FILTER (WHERE months >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE months >= 2) AS DOUBLE) / count(*) * 100 AS repeat_rate_pct
FROM (SELECT customer_id, CAST(date_trunc('month', min(registered_at)) AS DATE) AS cohort_month
      FROM silver_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
LEFT JOIN (SELECT customer_id, count(DISTINCT date_trunc('month', ordered_at)) AS months
           FROM silver_orders GROUP BY customer_id) USING (customer_id)
WHERE cohort_month IS NOT NULL GROUP BY cohort_month"""
KPIS_BY_STATE_AND_MONTH_SQL = S + _kpis(
    "(SELECT *, CAST(date_trunc('month', ordered_at) AS DATE) AS month FROM default_fact WHERE ordered_at IS NOT NULL)",
    "state, month")

NEXT_ORDER_RULES_SQL = S + """,
dated AS (SELECT * FROM default_fact WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND ordered_at IS NOT NULL),
placed AS (
  SELECT order_id, ordered_at, customer_id FROM dated
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ordered_at, customer_id) = 1),
steps AS (SELECT order_id, lead(order_id) OVER (PARTITION BY customer_id ORDER BY ordered_at, order_id) AS next_id FROM placed),
held AS (SELECT DISTINCT order_id, product_name AS item FROM dated WHERE product_name IS NOT NULL),
firsts AS (SELECT h.item, s.next_id FROM steps s JOIN held h USING (order_id) WHERE next_id IS NOT NULL),
totals AS (SELECT item, count(*) AS n FROM firsts GROUP BY item)
SELECT f.item AS antecedent, h.item AS consequent, count(*) AS step_count,
       CAST(count(*) AS DOUBLE) / any_value(t.n) * 100 AS confidence_pct
FROM firsts f JOIN held h ON f.next_id = h.order_id JOIN totals t ON f.item = t.item
GROUP BY f.item, h.item HAVING count(*) >= 2"""
RULE_BACKTEST_SQL = S + _rules("(SELECT * FROM default_fact WHERE ordered_at < TIMESTAMP '2024-07-01')") + """,
later AS (SELECT DISTINCT order_id, product_name AS item FROM default_fact
          WHERE ordered_at >= TIMESTAMP '2024-07-01' AND product_name IS NOT NULL AND order_id IS NOT NULL),
later_multi AS (SELECT * FROM later QUALIFY count(*) OVER (PARTITION BY order_id) >= 2),
single AS (SELECT item, count(*) AS n FROM later_multi GROUP BY item),
both_items AS (SELECT a.item AS a, b.item AS b, count(*) AS n FROM later_multi a JOIN later_multi b USING (order_id) GROUP BY a.item, b.item)
SELECT antecedent, consequent, confidence_pct AS past_confidence_pct, coalesce(s.n, 0) AS later_baskets,
       coalesce(p.n, 0) AS later_hits, CAST(coalesce(p.n, 0) AS DOUBLE) / s.n * 100 AS later_confidence_pct
FROM ranked LEFT JOIN single s ON antecedent = s.item LEFT JOIN both_items p ON antecedent = p.a AND consequent = p.b"""


def _faults(table: str, key: str, **faults: str) -> str:
    named = ", ".join(f"CASE WHEN {faults[c]} THEN '{c}' END" for c in sorted(faults))
    return (f"SELECT '{table}' AS table_name, {key} AS row_id, [x FOR x IN [{named}] IF x IS NOT NULL] AS bad_columns "
            f"FROM {table}")


def _no_parent(key: str, parent: str) -> str:
    return f"({key} IS NULL OR {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))"


QUARANTINE_BAD_ROWS_SQL = "SELECT * FROM (" + " UNION ALL ".join([
    _faults("clientes", "id_cliente", id_cliente="id_cliente IS NULL", data_cadastro=f"{_date('data_cadastro')} IS NULL"),
    _faults("pedidos", "id_pedido", id_pedido="id_pedido IS NULL", id_cliente=_no_parent("id_cliente", "clientes"),
            valor_total=f"{_money('valor_total')} IS NULL", data_pedido=f"{_date('data_pedido')} IS NULL"),
    _faults("produtos", "id_produto", id_produto="id_produto IS NULL", preco=f"{_money('preco')} IS NULL"),
    _faults("itens_pedido", "id_pedido", id_pedido=_no_parent("id_pedido", "pedidos"),
            id_produto=_no_parent("id_produto", "produtos"), quantidade="quantidade IS NULL",
            preco_unitario=f"{_money('preco_unitario')} IS NULL"),
]) + ") WHERE len(bad_columns) > 0"

KPI_ORDER_COUNT_SQL = f"SELECT order_count FROM ({_DEFAULT_KPIS})"
KPI_TOTAL_REVENUE_SQL = f"SELECT total_revenue FROM ({_DEFAULT_KPIS})"
KPI_LINE_COUNT_SQL = f"SELECT line_count FROM ({_DEFAULT_KPIS})"
KPI_AVERAGE_TICKET_SQL = f"SELECT average_ticket FROM ({_DEFAULT_KPIS})"
KPI_LINES_PER_BASKET_SQL = f"SELECT lines_per_basket FROM ({_DEFAULT_KPIS})"

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and name.isupper() and isinstance(value, str)
    and name not in ("FACT_COLUMNS_SQL",)
}
