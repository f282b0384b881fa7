"""DuckDB SQL equivalent of the word count queries."""

FREQUENT_WORDS = """
SELECT word, count(*) AS n FROM (SELECT unnest(string_split(raw_line, ' ')) AS word FROM prose_lines)
GROUP BY word HAVING count(*) >= 3
"""
