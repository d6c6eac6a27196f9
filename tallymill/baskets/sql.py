"""What the basket queries return, in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from tallymill.functions.sql import render_list_sql


def basket_members_ctes(source: str) -> str:
    """Common table expressions ``scans``, ``members`` (without repeats) and ``total``."""
    return f"""scans AS (SELECT bid, item FROM {source} WHERE bid IS NOT NULL AND item IS NOT NULL),
members AS (SELECT DISTINCT * FROM scans),
total AS (SELECT count(DISTINCT bid) AS n FROM members)"""


def frequent_itemsets_ctes(
    source: str, support: float, max_size: int | None = None
) -> str:
    """Like ``members_of``, plus ``frequent`` (items, frequency) and ``holders`` (bid, items)."""
    threshold = f"(SELECT n FROM total) * {support}::DOUBLE"
    return f"""{basket_members_ctes(source)},
singles AS (SELECT * FROM members QUALIFY count(*) OVER (PARTITION BY item) >= {threshold}),
holders AS (
    SELECT bid, [item] AS items FROM singles
    UNION ALL
    SELECT bid, list_append(items, item) AS grown FROM holders JOIN singles USING (bid)
    WHERE item > items[-1] AND {f"len(items) < {max_size}" if max_size else "true"}
    QUALIFY count(*) OVER (PARTITION BY grown) >= {threshold}
),
frequent AS (SELECT items, count(*) AS frequency FROM holders GROUP BY items)"""


_MEMBERS = basket_members_ctes("basket_items")

_CONTAINED = f"""{_MEMBERS},
set_members AS (SELECT DISTINCT * FROM candidate_sets WHERE set_id IS NOT NULL AND item IS NOT NULL),
given AS (SELECT set_id, list(item ORDER BY item) AS items FROM set_members GROUP BY set_id),
contained AS (
    SELECT bid, set_id, count(*) AS set_size
    FROM members JOIN set_members USING (item) JOIN (SELECT set_id, len(items) AS n_items FROM given) USING (set_id)
    GROUP BY bid, set_id, n_items HAVING count(*) = n_items
)"""

_RULES = """rules AS (
    SELECT head.items AS antecedent, consequent, whole.frequency, whole.frequency / head.frequency AS confidence
    FROM (SELECT *, unnest(items) AS consequent FROM frequent) AS whole
    JOIN frequent AS head ON head.items = [item FOR item IN whole.items IF item != consequent]
)"""

_REPORTED = f"""{frequent_itemsets_ctes("basket_items", 0.05)}, reported AS (
    SELECT * FROM frequent WHERE len(items) > 1
    UNION ALL
    SELECT [item], count(*) FROM scans GROUP BY item HAVING count(*) >= (SELECT n FROM total) * 0.05::DOUBLE
)"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_REPORTED}
SELECT {render_list_sql("items")} AS itemset, if(len(items) = 1, '$', {render_list_sql("items[:-2]")}) AS prefix,
       len(items)::INT AS set_size, frequency
FROM reported
"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {_REPORTED}
SELECT {render_list_sql("head.items")} AS antecedent, whole.items[-1] AS consequent, len(whole.items)::INT AS set_size,
       whole.frequency / head.frequency AS confidence
FROM reported AS whole JOIN reported AS head ON head.items = whole.items[:-2]
"""

BASKET_LISTS = f"""
WITH {_MEMBERS}
SELECT bid, {render_list_sql("list(item ORDER BY item)")} AS item_list, count(*) AS n_rows, count(DISTINCT item) AS n_items
FROM scans GROUP BY bid
"""

LARGEST_BASKET = f"""
SELECT bid, n_rows, item_list, count(*) OVER () AS n_baskets FROM ({BASKET_LISTS}) ORDER BY n_rows DESC, bid LIMIT 1
"""

FREQUENT_ITEMS = f"""
WITH {_MEMBERS}
SELECT item, count(*) AS frequency, count(DISTINCT bid) AS n_baskets, count(*) / (SELECT n FROM total) AS support
FROM scans GROUP BY item HAVING count(*) >= (SELECT n FROM total) * 0.05::DOUBLE
"""

CANDIDATE_TRIPLES = f"""
WITH RECURSIVE {frequent_itemsets_ctes("basket_items", 0.01, max_size=2)}
SELECT {render_list_sql("list_append(ab.items, ac.items[2])")} AS itemset, {render_list_sql("ab.items")} AS prefix,
       ac.items[2] AS last_item
FROM frequent AS ab JOIN frequent AS ac ON ab.items[1] = ac.items[1] AND ab.items[2] < ac.items[2]
"""

PRUNED_QUADRUPLES = f"""
WITH RECURSIVE {frequent_itemsets_ctes("basket_items", 0.01, max_size=3)},
triples AS (SELECT items[1] AS x, items[2] AS y, items[3] AS z, frequency FROM frequent WHERE len(items) = 3)
SELECT {render_list_sql("[abc.x, abc.y, abc.z, abd.z]")} AS itemset,
       least(abc.frequency, abd.frequency, acd.frequency, bcd.frequency) AS frequency_bound
FROM triples AS abc
JOIN triples AS abd ON abd.x = abc.x AND abd.y = abc.y AND abd.z > abc.z
JOIN triples AS acd ON acd.x = abc.x AND acd.y = abc.z AND acd.z = abd.z
JOIN triples AS bcd ON bcd.x = abc.y AND bcd.y = abc.z AND bcd.z = abd.z
"""

CANDIDATE_SET_SUPPORT = f"""
WITH {_CONTAINED}
SELECT set_id, {render_list_sql("items")} AS itemset, count(bid) AS frequency,
       count(bid) >= (SELECT n FROM total) * 0.05::DOUBLE AS is_frequent
FROM given LEFT JOIN contained USING (set_id) GROUP BY set_id, items
"""

CONTAINED_SETS = f"""
WITH {_CONTAINED}
SELECT bid, set_id, set_size::INT AS set_size, basket_size
FROM contained JOIN (SELECT bid, count(*)::INT AS basket_size FROM members GROUP BY bid) USING (bid)
"""

LOW_SUPPORT_ITEMSETS = f"""
WITH RECURSIVE {frequent_itemsets_ctes("basket_items", 0.003, max_size=3)}
SELECT {render_list_sql("items")} AS itemset, len(items)::INT AS set_size, frequency,
       frequency / (SELECT n FROM total) AS support
FROM frequent
"""

CLOSED_ITEMSETS = f"""
WITH RECURSIVE {frequent_itemsets_ctes("basket_items", 0.01)}
SELECT {render_list_sql("own.items")} AS itemset, len(own.items)::INT AS set_size, own.frequency,
       count(larger.items) = 0 AS is_maximal
FROM frequent AS own
LEFT JOIN frequent AS larger ON len(larger.items) > len(own.items) AND list_has_all(larger.items, own.items)
GROUP BY own.items, own.frequency HAVING count(*) FILTER (larger.frequency = own.frequency) = 0
"""

CONFIDENT_RULES = f"""
WITH RECURSIVE {frequent_itemsets_ctes("basket_items", 0.01)}, {_RULES}
SELECT {render_list_sql("antecedent")} AS antecedent, consequent, rules.frequency,
       rules.frequency / (SELECT n FROM total) AS support, confidence,
       confidence * (SELECT n FROM total) / frequent.frequency AS lift
FROM rules JOIN frequent ON items = [consequent] WHERE confidence >= 0.5
"""

RECOMMENDATIONS = f"""
WITH RECURSIVE {frequent_itemsets_ctes("basket_items", 0.05)}, {_RULES}, scores AS (
    SELECT bid, consequent AS item, max(confidence) AS score FROM holders JOIN rules ON items = antecedent GROUP BY ALL
)
SELECT bid, row_number() OVER (PARTITION BY bid ORDER BY score DESC, item)::INT AS place, item, score
FROM scores ANTI JOIN members USING (bid, item) QUALIFY place <= 3
"""

ITEM_NEIGHBOURS = f"""
WITH {_MEMBERS}, counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM members), scores AS (
    SELECT a.item, b.item AS neighbour, count(*) AS together, count(*) / (a.n + b.n - count(*)) AS score
    FROM counted AS a JOIN counted AS b ON a.bid = b.bid AND a.item != b.item GROUP BY a.item, b.item, a.n, b.n
)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY score DESC, neighbour)::INT AS place,
       neighbour, together, score
FROM scores QUALIFY place <= 10
"""

BOUGHT_WITH_BESTSELLERS = f"""
WITH {basket_members_ctes("basket_items")},
counts AS (SELECT item, count(*) AS frequency FROM members GROUP BY item),
given AS (SELECT item FROM counts ORDER BY frequency DESC, item LIMIT 3),
matching AS (
    SELECT bid FROM members JOIN given USING (item) GROUP BY bid HAVING count(*) = (SELECT count(*) FROM given)
)
SELECT item, count(*) AS together, frequency, count(*) / m AS confidence, count(*) / m * n / frequency AS lift
FROM members JOIN matching USING (bid) JOIN counts USING (item), total, (SELECT count(*) AS m FROM matching)
WHERE item NOT IN (SELECT item FROM given) GROUP BY item, frequency, m, n
"""
