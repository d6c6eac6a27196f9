"""What the access-log queries return, in DuckDB SQL. The tests compare the two."""

from tallymill.baskets.sql import frequent_itemsets_ctes

LINE_URLS = r"""line_urls AS (
    SELECT line_id, log_file, nullif(regexp_extract(line, '("\w+\s+)(.+?)(\s+HTTP)', 2), '') AS url
    FROM access_log
)"""

REQUESTS = LINE_URLS + r""", matched AS (
    SELECT line_id, unnest(regexp_extract(
        line,
        '^(\S+) \S+ \S+ \[(\d\d/[A-Z][a-z]{2}/\d{4}):(\d\d):(\d\d):(\d\d) ([+-])(\d\d)(\d\d)\]'
        || ' "(.*)" (\d{3}) (\d{1,12}|-)$',
        ['host', 'day', 'h', 'm', 's', 'sign', 'offset_h', 'offset_m', 'request', 'status', 'size']
    ))
    FROM access_log
), timed AS (
    SELECT *, try_strptime(day || ' ' || h || m || s, '%d/%b/%Y %H%M%S') AS local_time,
           try_cast(sign || offset_h AS INT) * 60 + try_cast(sign || offset_m AS INT) AS offset_minutes
    FROM matched WHERE h < '24' AND m < '60' AND s < '60' AND offset_m < '60'
), requests AS (
    SELECT line_id, host, local_time - to_minutes(offset_minutes) AS requested_at, url,
           try_cast(status AS INT) AS status, try_cast(nullif(size, '-') AS BIGINT) AS n_bytes
    FROM timed JOIN line_urls USING (line_id)
    WHERE year(local_time) > 0 AND abs(offset_minutes) <= 18 * 60
)"""

URL_COUNTS = f"WITH {LINE_URLS} SELECT url, count(*) AS hits FROM line_urls WHERE url IS NOT NULL GROUP BY url"

LOADED_REQUESTS = f"WITH {REQUESTS} SELECT * FROM requests"

INDEXED_LINES = "SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS row_index, line FROM access_log"

HOST_SESSIONS = f"""
WITH {REQUESTS}, paused AS (
    SELECT *, epoch(requested_at - lag(requested_at) OVER (PARTITION BY host ORDER BY requested_at, line_id)) AS pause
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY host ORDER BY requested_at, line_id) AS session_no
    FROM paused
)
SELECT host, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes,
       first(url ORDER BY requested_at, line_id) AS entry_url,
       last(url ORDER BY requested_at, line_id) AS exit_url
FROM numbered GROUP BY host, session_no
"""

PAGE_TRANSITIONS = f"""
WITH {REQUESTS}, steps AS (
    SELECT lag(url) OVER in_order AS from_url, url AS to_url,
           epoch(requested_at - lag(requested_at) OVER in_order) AS pause
    FROM requests WHERE url IS NOT NULL
    WINDOW in_order AS (PARTITION BY host ORDER BY requested_at, line_id)
)
SELECT from_url, to_url, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS probability
FROM steps WHERE pause <= 1800 GROUP BY from_url, to_url
"""

FREQUENT_PAGE_SETS = f"""
WITH RECURSIVE {REQUESTS}, views AS (
    SELECT host || ' ' || requested_at::DATE AS bid, url AS item FROM requests
), {frequent_itemsets_ctes("views", 0.01, max_size=3)}
SELECT array_to_string(items, chr(10)) AS urls, len(items)::INT AS set_size, frequency FROM frequent
"""

DECODED_PATHS = rf"""
WITH {LINE_URLS}, paths AS (SELECT line_id, split_part(url, '?', 1) AS raw_path FROM line_urls WHERE url IS NOT NULL),
bytes AS (
    SELECT *, unhex(coalesce(array_to_string([
        if(length(piece) = 3, piece[2:], hex(encode(piece)))
        FOR piece IN regexp_extract_all(raw_path, '%[0-9A-Fa-f]{{2}}|.')
    ], ''), '')) AS decoded
    FROM paths
)
SELECT line_id, raw_path, try(decode(decoded)) AS decoded_path FROM access_log LEFT JOIN bytes USING (line_id)
"""

ROUTE_COUNTS = f"""
WITH {LINE_URLS}
SELECT regexp_replace(split_part(url, '?', 1), '[0-9]+', '#', 'g') AS route,
       count(*) AS hits, count(DISTINCT url) AS n_urls, min(line_id) AS first_line_id
FROM line_urls WHERE url IS NOT NULL GROUP BY route
"""

QUERY_PARAMETERS = f"""
WITH {LINE_URLS}, lists AS (
    SELECT line_id, regexp_extract_all(url[instr(url, '?') + 1:], '[^&]+') AS pieces
    FROM line_urls WHERE contains(url, '?')
), pieces AS (SELECT line_id, generate_subscripts(pieces, 1) AS param_no, unnest(pieces) AS piece FROM lists)
SELECT line_id, param_no::INT AS param_no, split_part(piece, '=', 1) AS param_name,
       CASE WHEN contains(piece, '=') THEN piece[instr(piece, '=') + 1:] END AS param_value
FROM pieces
"""

PAGE_SEQUENCES = f"""
WITH RECURSIVE {REQUESTS}, paused AS (
    SELECT host, url, row_number() OVER in_order AS step, epoch(requested_at - lag(requested_at) OVER in_order) AS pause
    FROM requests WHERE url IS NOT NULL
    WINDOW in_order AS (PARTITION BY host ORDER BY requested_at, line_id)
), views AS MATERIALIZED (
    SELECT host, url, step, count(*) FILTER (pause > 1800) OVER (PARTITION BY host ORDER BY step) AS session_no
    FROM paused
), sessions AS (SELECT DISTINCT host, session_no FROM views),
total AS (SELECT count(*) AS n FROM sessions),
holders(host, session_no, urls, reached) AS (
    SELECT host, session_no, []::VARCHAR[], 0::BIGINT FROM sessions
    UNION ALL
    SELECT host, session_no, list_append(urls, url) AS longer, min(step)
    FROM holders JOIN views USING (host, session_no) WHERE step > reached GROUP BY host, session_no, longer
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT n FROM total) * 0.01::DOUBLE
)
SELECT array_to_string(steps, chr(10)) AS urls, len(steps)::INT AS n_steps, frequency, frequency / n AS support
FROM (SELECT urls AS steps, count(*) AS frequency FROM holders WHERE len(urls) > 0 GROUP BY urls), total
"""
