"""What the order queries return, in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from tallymill.baskets.sql import frequent_itemsets_ctes
from tallymill.functions.sql import render_list_sql, parse_date_sql
from tallymill.orders.exports import CUSTOMERS, LINE_ITEMS, NATIONS, ORDERS

_SCHEMAS = {
    export.name: export.schema for export in (NATIONS, CUSTOMERS, ORDERS, LINE_ITEMS)
}
_FORMATS = {"bigint": r"-?\d{1,18}", "decimal(14,2)": r"-?\d{1,12}(\.\d{1,2})?"}


def _field_count_check_sql(table: str) -> str:
    return (
        rf"regexp_full_match(line, '([^|]*\|){{{len(_SCHEMAS[table].split(', '))}}}')"
    )


def _cast_sql(text: str, data_type: str) -> str:
    if data_type in _FORMATS:
        return f"CASE WHEN regexp_full_match({text}, '{_FORMATS[data_type]}') THEN {text}::{data_type} END"
    return parse_date_sql(text) if data_type == "date" else text


def valid_lines_sql(table: str, *names: str) -> str:
    """A subquery with ``line_id`` and the named fields, by default all, of the lines where they are valid."""
    fields = [field.split() for field in _SCHEMAS[table].split(", ")]
    columns = [
        f"{_cast_sql(f'fields[{position}]', data_type)} AS {name}"
        for position, (name, data_type) in enumerate(fields, 1)
        if name in names or not names
    ]
    return f"""(SELECT * FROM (
        SELECT line_id, {", ".join(columns)}
        FROM (SELECT line_id, string_split(line, '|') AS fields FROM {table} WHERE {_field_count_check_sql(table)})
    ) WHERE COLUMNS(*) IS NOT NULL)"""


def _verdicts_sql(
    table: str, key: str, parent: str | None = None, parent_key: str | None = None
) -> str:
    is_orphan = (
        f"{parent_key} NOT IN (SELECT {parent_key} FROM {valid_lines_sql(parent)})"
        if parent
        else "false"
    )
    return f"""
    SELECT '{table}' AS table_name, line_id,
           CASE WHEN NOT {_field_count_check_sql(table)} THEN 'field_count' WHEN copy_no IS NULL THEN 'bad_value'
                WHEN copy_no > 1 THEN 'repeated_key' WHEN {is_orphan} THEN 'orphan' ELSE 'ok' END AS verdict
    FROM {table} LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY line_id) AS copy_no FROM {valid_lines_sql(table)}
    ) USING (line_id)"""


PAIRS_AND_REVENUE = f"""
SELECT orderkey, count(*) AS pairs, sum(extendedprice)::DOUBLE AS revenue
FROM {valid_lines_sql("orders_tbl", "orderkey", "orderstatus")}
JOIN {valid_lines_sql("lineitem_tbl", "orderkey", "extendedprice", "shipdate")} USING (orderkey)
WHERE orderstatus = 'F' AND shipdate > DATE '1996-01-01' AND shipdate <= DATE '1996-12-31'
GROUP BY orderkey
"""

ORDER_REVENUE = f"SELECT orderkey, revenue FROM ({PAIRS_AND_REVENUE})"

SHIPPING_PRIORITY = f"""
SELECT orderkey, sum(extendedprice::DECIMAL(20, 2) * (1 - discount))::DOUBLE AS revenue, orderdate, shippriority
FROM {valid_lines_sql("customer_tbl", "custkey", "mktsegment")}
JOIN {valid_lines_sql("orders_tbl", "orderkey", "custkey", "orderdate", "shippriority")} USING (custkey)
JOIN {valid_lines_sql("lineitem_tbl", "orderkey", "extendedprice", "discount", "shipdate")} USING (orderkey)
WHERE mktsegment = 'AUTOMOBILE' AND orderdate < DATE '1995-03-12' AND shipdate > DATE '1995-03-12'
GROUP BY ALL
"""

RETURNED_ITEM_REVENUE = f"""
WITH losses AS (
    SELECT custkey, sum(extendedprice::DECIMAL(20, 2) * (1 - discount))::DOUBLE AS revenue
    FROM {valid_lines_sql("orders_tbl", "orderkey", "custkey", "orderdate")}
    JOIN {valid_lines_sql("lineitem_tbl", "orderkey", "extendedprice", "discount", "returnflag")} USING (orderkey)
    WHERE orderdate > DATE '1990-12-31' AND returnflag = 'R' GROUP BY custkey
)
SELECT custkey, customers.name AS customer_name, address, nations.name AS nation_name,
       acctbal::DOUBLE AS acctbal, revenue
FROM {valid_lines_sql("customer_tbl", "custkey", "name", "address", "nationkey", "acctbal")} AS customers
JOIN {valid_lines_sql("nation_tbl", "nationkey", "name")} AS nations USING (nationkey)
JOIN losses USING (custkey)
"""

LOADED_LINE_ITEMS = f"SELECT * FROM {valid_lines_sql('lineitem_tbl')}"

EXPORT_AUDIT = f"""
SELECT table_name, verdict, count(*) AS n_lines, min(line_id) AS first_line_id
FROM (
    {_verdicts_sql("nation_tbl", "nationkey")}
    UNION ALL {_verdicts_sql("customer_tbl", "custkey", "nation_tbl", "nationkey")}
    UNION ALL {_verdicts_sql("orders_tbl", "orderkey", "customer_tbl", "custkey")}
    UNION ALL {_verdicts_sql("lineitem_tbl", "orderkey, linenumber", "orders_tbl", "orderkey")}
) GROUP BY ALL
"""

CUSTOMERS_WITH_NATION = f"""
SELECT custkey, customers.name, mktsegment, nationkey, nations.name AS nation_name
FROM {valid_lines_sql("customer_tbl")} AS customers JOIN {valid_lines_sql("nation_tbl")} AS nations USING (nationkey)
"""

LINES_WITH_ORDER = f"""
SELECT custkey, orderkey, linenumber, shipdate, orderdate
FROM {valid_lines_sql("lineitem_tbl")}
JOIN (SELECT DISTINCT ON (orderkey) * FROM {valid_lines_sql("orders_tbl")} ORDER BY orderdate, custkey) USING (orderkey)
"""

REVENUE_UNDER_CAPS = """
SELECT l_suppkey, cap_percent,
       sum(l_extendedprice * (1 - least(l_discount, cap_percent / 100))) AS revenue,
       count(*) FILTER (l_discount > cap_percent / 100) AS capped_lines
FROM (SELECT *, unnest([0, 2, 4, 6, 8, 10]) AS cap_percent FROM lineitem)
WHERE l_suppkey IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL GROUP BY ALL
"""

SUPPLY_GRID = """
SELECT n_nationkey, p_partkey, count(l_partkey) AS n_lines, coalesce(sum(l_quantity), 0) AS quantity
FROM (SELECT n_nationkey, p_partkey FROM nation, part)
LEFT JOIN (SELECT * FROM lineitem JOIN supplier ON l_suppkey = s_suppkey)
       ON l_partkey = p_partkey AND s_nationkey = n_nationkey
GROUP BY ALL
"""

BRAND_RULES = f"""
WITH RECURSIVE brands AS (
    SELECT l_orderkey AS bid, try_cast(p_brand[7:] AS INT) AS item
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE regexp_full_match(p_brand, 'Brand#[0-9]{{1,9}}')
), {frequent_itemsets_ctes("brands", 0.003, max_size=3)}
SELECT {render_list_sql("head.items")} AS antecedent, whole.items[-1] AS consequent, whole.frequency,
       whole.frequency / head.frequency AS confidence
FROM frequent AS whole JOIN frequent AS head ON head.items = whole.items[:-2]
"""

RETURNED_PART_TRIANGLES = """
WITH returned AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_returnflag = 'R'), links AS (
    SELECT a.l_partkey AS lo, b.l_partkey AS hi, count(*) AS weight
    FROM returned AS a JOIN returned AS b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
    GROUP BY ALL
)
SELECT ab.lo AS part_a, ab.hi AS part_b, bc.hi AS part_c, least(ab.weight, bc.weight, ac.weight) AS min_weight
FROM links AS ab JOIN links AS bc ON ab.hi = bc.lo JOIN links AS ac ON ac.lo = ab.lo AND ac.hi = bc.hi
"""

CUSTOMERS_LOST = f"""
WITH placed AS {valid_lines_sql("orders_tbl", "custkey", "orderdate")}
SELECT custkey, name AS customer_name, acctbal::DOUBLE AS acctbal, mktsegment
FROM {valid_lines_sql("customer_tbl", "custkey", "name", "acctbal", "mktsegment")}
WHERE custkey IN (SELECT custkey FROM placed WHERE year(orderdate) = 1996)
  AND custkey NOT IN (SELECT custkey FROM placed WHERE year(orderdate) > 1996)
"""

LATE_SUPPLIERS = f"""
WITH placed AS {valid_lines_sql("orders_tbl", "orderkey", "orderstatus")}, suppliers AS (
    SELECT list(DISTINCT suppkey) AS everyone, list(DISTINCT suppkey) FILTER (receiptdate > commitdate) AS late
    FROM {valid_lines_sql("lineitem_tbl", "orderkey", "suppkey", "commitdate", "receiptdate")}
    WHERE orderkey IN (SELECT orderkey FROM placed WHERE orderstatus = 'F') GROUP BY orderkey
)
SELECT suppkey, count(*) AS shared_orders, count(*) FILTER (list_contains(late, suppkey)) AS late_orders,
       count(*) FILTER (late = [suppkey]) AS sole_late_orders
FROM (SELECT unnest(everyone) AS suppkey, late FROM suppliers WHERE len(everyone) > 1) GROUP BY suppkey
"""

TRANSIT_PERIODS = f"""
WITH marked AS (
    SELECT *, shipdate > max(receiptdate) OVER (
        PARTITION BY partkey ORDER BY shipdate, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS is_new
    FROM {valid_lines_sql("lineitem_tbl", "partkey", "shipdate", "receiptdate")} WHERE shipdate <= receiptdate
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY partkey ORDER BY shipdate, line_id) AS period FROM marked
)
SELECT partkey, min(shipdate) AS first_day, max(receiptdate) AS last_day, count(*) AS n_lines
FROM numbered GROUP BY partkey, period
"""
