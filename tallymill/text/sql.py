"""What the text queries return, in DuckDB SQL. The tests compare the two."""

from tallymill.functions.sql import words

WORD_COUNTS = f"""
SELECT count(*) AS occurrences, word FROM (SELECT unnest({words("line")}) AS word FROM text_lines) GROUP BY word
"""

CHARACTER_PROFILE = """
SELECT unicode(symbol) AS code_point, count(*) AS occurrences, count(DISTINCT line_id) AS n_lines
FROM (SELECT line_id, unnest(regexp_extract_all(line, '(?s).')) AS symbol FROM text_lines)
GROUP BY code_point
"""
