"""What the web queries return, in DuckDB SQL. The tests compare the two."""

from tallymill.functions.sql import parse_date_sql, words

DAYS = (
    f"days AS (SELECT *, {parse_date_sql('visit_date')} AS visit_day FROM web_visits)"
)
DATED = f"{DAYS}, dated AS (SELECT * FROM days WHERE visit_day IS NOT NULL)"

UNVISITED_RANKS = f"""
WITH {DATED}
SELECT page_rank, url, avg_duration
FROM web_ranks JOIN web_documents USING (url)
ANTI JOIN (SELECT url FROM dated WHERE year(visit_day) = 2007) USING (url)
WHERE page_rank > 40 AND contains(contents, ' editors ') AND contains(contents, ' oscillations ')
"""

VISIT_TOTALS = """
SELECT count(*) AS visits, sum(ad_revenue) AS revenue, min(ad_revenue) AS min_revenue,
       max(ad_revenue) AS max_revenue, sum(duration_s)::BIGINT AS total_duration,
       min(duration_s) AS min_duration, max(duration_s) AS max_duration,
       min(url) AS min_url, max(url) AS max_url
FROM web_visits HAVING count(*) > 0
"""

REVENUE_BY_NETWORK = f"""
WITH {DATED}, split AS (SELECT *, string_split(source_ip, '.') AS parts FROM dated)
SELECT CASE WHEN len(parts) > 2 THEN parts[1] || '.' || parts[2] ELSE 'other' END AS network,
       year(visit_day)::INT AS visit_year, count(*) AS visits, coalesce(sum(ad_revenue), 0) AS revenue
FROM split GROUP BY ALL
"""

DAILY_VISIT_CALENDAR = """
WITH calendar AS (SELECT range AS day_no, DATE '2005-01-01' + range::INT AS visit_day FROM range(1826))
SELECT day_no, visit_day, count(visit_date) AS visits, coalesce(sum(ad_revenue), 0) AS revenue
FROM calendar LEFT JOIN web_visits ON visit_date = strftime(visit_day, '%Y-%m-%d') GROUP BY ALL
"""

TOP_PAGES_PER_COUNTRY = """
SELECT country_code, row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, url)::INT AS place,
       url, count(*) AS visits
FROM web_visits WHERE country_code IS NOT NULL AND url IS NOT NULL
GROUP BY country_code, url QUALIFY place <= 10
"""

DISTINCT_VISITS = "SELECT DISTINCT * FROM web_visits"

TYPICAL_DURATIONS = """
WITH ordered AS (
    SELECT url, duration_s, row_number() OVER (PARTITION BY url ORDER BY duration_s) AS place,
           count(*) OVER (PARTITION BY url) AS n_values
    FROM web_visits WHERE url IS NOT NULL AND duration_s IS NOT NULL
)
SELECT url, n_values, avg(duration_s) AS trimmed_mean
FROM ordered WHERE place > n_values // 10 AND place <= n_values - n_values // 10 GROUP BY ALL
"""

VISIT_STREAKS = f"""
WITH {DATED}, runs AS (
    SELECT url, visit_day, visit_day - dense_rank() OVER (PARTITION BY url ORDER BY visit_day)::INT AS run
    FROM dated WHERE url IS NOT NULL
)
SELECT url, min(visit_day) AS first_day, max(visit_day) AS last_day,
       count(DISTINCT visit_day)::INT AS n_days, count(*) AS visits
FROM runs GROUP BY url, run HAVING n_days >= 2
"""

VISITOR_HISTORIES = f"""
WITH {DATED}
SELECT source_ip, count(*) OVER so_far AS visit_no, visit_day, duration_s, url,
       sum(coalesce(duration_s, 0)) OVER so_far::BIGINT AS running_duration
FROM dated WHERE source_ip IS NOT NULL
WINDOW so_far AS (
    PARTITION BY source_ip ORDER BY visit_day, duration_s DESC NULLS LAST, url NULLS LAST
    ROWS UNBOUNDED PRECEDING
)
"""

TOP_VISITORS = f"""
WITH {DATED}, best AS (SELECT url, max(page_rank) AS page_rank FROM web_ranks GROUP BY url), visitors AS (
    SELECT source_ip, count(*) AS visits,
           coalesce(sum(round(ad_revenue * 100)::BIGINT), 0)::BIGINT AS revenue_cents, avg(page_rank) AS mean_rank
    FROM dated LEFT JOIN best USING (url)
    WHERE source_ip IS NOT NULL AND year(visit_day) = 2007 GROUP BY source_ip
)
SELECT row_number() OVER (ORDER BY revenue_cents DESC, source_ip)::INT AS place, * FROM visitors
QUALIFY place <= 100
"""

RETURNS_TO_PAGES = f"""
WITH {DATED}
SELECT source_ip, url, year(visit_day)::INT AS visit_year, count(*) AS visits,
       lead(count(*)) OVER years AS next_year_visits
FROM dated WHERE source_ip IS NOT NULL AND url IS NOT NULL GROUP BY source_ip, url, visit_year
WINDOW years AS (PARTITION BY source_ip, url ORDER BY visit_year)
QUALIFY lead(visit_year) OVER years = visit_year + 1
"""

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
VISITS_FROM_NETWORKS = rf"""
SELECT source_ip, url, visit_date FROM web_visits
WHERE regexp_full_match(source_ip, '(10\.(1[6-9]|2\d|3[01])\.{_OCTET}|192\.0\.2)\.{_OCTET}')
"""

VISITOR_ACTIVITY = f"""
WITH {DATED}
SELECT source_ip, count(*) AS visits, min(visit_day) AS first_day, max(visit_day) AS last_day,
       bit_or(1 << (month(visit_day) - 1))::INT AS month_mask
FROM dated WHERE source_ip IS NOT NULL GROUP BY source_ip
"""

PAGE_KEY_MATCHES = """
WITH visits AS (SELECT *, lower(trim(regexp_extract(url, '^[^?#]*'), ' ')) AS page_key FROM web_visits),
ranks AS (SELECT *, lower(trim(regexp_extract(url, '^[^?#]*'), ' ')) AS page_key FROM web_ranks)
SELECT page_key, count(*) AS pairs, count(*) FILTER (visits.url = ranks.url) AS exact_pairs,
       coalesce(sum(page_rank * duration_s), 0)::BIGINT AS rank_seconds
FROM visits JOIN ranks USING (page_key) GROUP BY page_key
"""

RECONCILED_PAGES = """
WITH ranks AS (
    SELECT url, count(*) AS n_rows, max(page_rank) AS best_rank, max(avg_duration) AS expected_duration
    FROM web_ranks GROUP BY url
)
SELECT url, coalesce(n_rows, 0) AS rank_rows, count(web_visits.url) AS visit_rows, best_rank,
       expected_duration, count(*) FILTER (duration_s > expected_duration) AS longer_visits
FROM ranks FULL JOIN web_visits USING (url) WHERE url IS NOT NULL GROUP BY ALL
"""

CRAWLED_RANKS = "SELECT * FROM web_ranks SEMI JOIN web_documents USING (url)"

UNRANKED_VISITS = (
    "SELECT source_ip, url, visit_date FROM web_visits ANTI JOIN web_ranks USING (url)"
)

BEST_PAGES = """
WITH complete AS (SELECT DISTINCT * FROM web_ranks WHERE COLUMNS(*) IS NOT NULL)
SELECT * FROM complete AS page
WHERE NOT EXISTS (
    SELECT 1 FROM complete AS other
    WHERE other.page_rank >= page.page_rank AND other.avg_duration >= page.avg_duration
      AND (other.page_rank > page.page_rank OR other.avg_duration > page.avg_duration)
)
"""

SEARCH_MATCHES = f"""
WITH pages AS (SELECT row_number() OVER () AS page_no, url, contents FROM web_documents WHERE contents IS NOT NULL),
tokens AS (SELECT page_no, unnest({words("contents")}) AS search_term FROM pages),
scores AS (SELECT page_no, search_term, count(*) AS score FROM tokens GROUP BY ALL),
searches AS (SELECT url, lower(search_word) AS search_term FROM web_visits WHERE search_word != '')
SELECT url, search_term, count(*) AS pairs, count(score) AS matched_pairs,
       coalesce(sum(score), 0)::BIGINT AS occurrences
FROM searches JOIN pages USING (url) LEFT JOIN scores USING (page_no, search_term) GROUP BY ALL
"""

INDEX_ENTRIES = f"""
WITH tokens AS (
    SELECT unnest({words("contents")}) AS word, url
    FROM (SELECT DISTINCT url, contents FROM web_documents WHERE url IS NOT NULL)
)
SELECT word, url, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS n_urls
FROM tokens GROUP BY word, url
"""

KEYWORD_SEARCH = f"""
SELECT url, sum(occurrences)::BIGINT AS occurrences
FROM ({INDEX_ENTRIES}) WHERE word IN ('editors', 'oscillations') GROUP BY url HAVING count(*) = 2
"""

URL_MENTIONS = """
SELECT 'documents' AS origin, url FROM web_documents
UNION ALL SELECT 'ranks', url FROM web_ranks
UNION ALL SELECT 'visits', url FROM web_visits
"""

RANK_VISIT_PAIRS = """
WITH texts AS (
    SELECT coalesce(COLUMNS(*)::VARCHAR, 'None') FROM (SELECT * FROM web_ranks JOIN web_visits USING (url))
)
SELECT format('(({}, {}, {}), ({}, {}, {}))', page_rank, url, avg_duration, source_ip, visit_date, duration_s)
       AS rendered
FROM texts
"""

REIMPORTED_DOCUMENTS = "SELECT url, contents FROM web_documents"

COUNTRY_PROFILE = """
SELECT if(grouping(country_code) = 1, 'all', 'country') AS scope, country_code, count(*) AS visits,
       sum(duration_s)::BIGINT AS total_duration, max(duration_s) AS max_duration,
       stddev_pop(duration_s) AS duration_stddev,
       exp(avg(ln(if(isfinite(ad_revenue) AND ad_revenue > 0, ad_revenue, NULL)))) AS typical_revenue
FROM web_visits GROUP BY ROLLUP (country_code) HAVING count(*) > 0
"""

PRINTED_AUDIENCE = """
SELECT format('(({}, {}), {}, {})', coalesce(country_code, 'None'), coalesce(language_code, 'None'),
              count(*), coalesce(sum(duration_s)::VARCHAR, 'None')) AS rendered
FROM web_visits GROUP BY country_code, language_code
"""

VISITOR_RETENTION = f"""
WITH {DATED}, cohorts AS (
    SELECT source_ip, visit_day, date_trunc('month', min(visit_day) OVER (PARTITION BY source_ip))::DATE AS cohort_month
    FROM dated WHERE source_ip IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT source_ip) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, visit_day)::INT AS months_later,
       count(DISTINCT source_ip) AS visitors, cohort_size, visitors / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_later, cohort_size
"""
