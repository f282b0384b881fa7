"""DuckDB SQL equivalents of the rate queries. Pages are tokenized by tag; only common HTML entities are decoded."""

from tabmill.plans.sql_parts import parse_decimal_sql

_SPACE = r"[\s\x{a0}]"

_TOKENS = r"""
SELECT page_id, layout, place, token, lower(regexp_extract(token, '^<(/?[!\w]+)', 1)) AS tag,
       string_split(regexp_extract(token, '^<[^>]* class="([^"]*)"', 1), ' ') AS classes
FROM (
    SELECT page_id, layout, unnest(parts) AS token, unnest(generate_series(1, len(parts))) AS place
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(html, '<!--.*?-->', '', 'gs'), '<[^>]*>|[^<]+') AS parts
        FROM rate_pages WHERE http_status = 200
    )
)
"""

_TEXT = f"""
coalesce(string_agg(token, '' ORDER BY place) FILTER (tag = ''), '')
    .replace('&nbsp;', chr(160)).replace('&ndash;', '–').replace('&#8211;', '–').replace('&mdash;', '—')
    .replace('&amp;', '&').regexp_replace('^{_SPACE}+|{_SPACE}+$', '', 'g')
"""

TABLE_ROWS = f"""
WITH located AS (
    SELECT *, count(*) FILTER (tag = 'table') OVER page AS tables_opened,
           count(*) FILTER (tag = '/table') OVER page AS tables_closed,
           count(*) FILTER (tag IN ('thead', 'tbody', 'tfoot')) OVER page AS section,
           count(*) FILTER (tag = 'tr') OVER page AS row_no,
           count(*) FILTER (tag IN ('th', 'td', '/th', '/td')) OVER page AS cell_no
    FROM ({_TOKENS}) WHERE layout = 'table' WINDOW page AS (PARTITION BY page_id ORDER BY place)
), second_table AS (
    SELECT * FROM located WHERE tables_opened = 2 AND tables_closed = 1
    QUALIFY row_no > min(row_no) FILTER (tag = 'tr') OVER (PARTITION BY page_id, section)
), cells AS (
    SELECT page_id, row_no, cell_no, arg_min(tag, place) AS kind, {_TEXT} AS content
    FROM second_table GROUP BY ALL
), table_rows AS (
    SELECT page_id, row_no, (list(content ORDER BY cell_no) FILTER (kind = 'th'))[1] AS age_label,
           (list(content ORDER BY cell_no) FILTER (kind = 'td'))[10] AS figure
    FROM cells GROUP BY ALL
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY row_no)::INT AS item_no, age_label,
       {parse_decimal_sql("figure")} AS rate
FROM table_rows WHERE age_label IS NOT NULL AND figure IS NOT NULL
"""

CARD_ITEMS = f"""
WITH located AS (
    SELECT *, count(*) FILTER (tag = 'div') OVER page - count(*) FILTER (tag = '/div') OVER page AS depth,
           count(*) FILTER (tag = 'div' AND list_contains(classes, 'card-body')) OVER page AS card_no,
           count(*) FILTER (tag IN ('li', '/li')) OVER page AS stretch
    FROM ({_TOKENS}) WHERE layout = 'cards' WINDOW page AS (PARTITION BY page_id ORDER BY place)
), inside AS (
    SELECT * FROM located WHERE card_no IN (3, 4)
    WINDOW card AS (PARTITION BY page_id, card_no ORDER BY place)
    QUALIFY min(depth) OVER card = first_value(depth) OVER card
), items AS (
    SELECT page_id, card_no, stretch, {_TEXT} AS item_text FROM inside GROUP BY page_id, card_no, stretch
    HAVING bool_or(tag = 'li' AND (card_no = 4 OR list_contains(classes, 'main')))
)
SELECT page_id, if(card_no = 3, 'sex', 'age') AS topic,
       row_number() OVER (PARTITION BY page_id, card_no ORDER BY stretch)::INT AS item_no, item_text
FROM items
"""

_SENTENCES = f"SELECT *, regexp_split_to_array(item_text, '{_SPACE}+') AS words FROM ({CARD_ITEMS})"
_RATE = parse_decimal_sql("trim(rate_word, '()%')")

RATES_BY_SEX = f"""
WITH stated AS (
    SELECT page_id, item_no, words[7] AS sex, words[8] AS rate_word, {_RATE} AS rate
    FROM ({_SENTENCES}) WHERE topic = 'sex'
)
SELECT page_id, sex, arg_max(rate, item_no) AS rate FROM stated WHERE rate IS NOT NULL GROUP BY ALL
"""

AGE_BANDS = f"""
WITH sentences AS (
    SELECT page_id, item_no, contains(' ' || array_to_string(words, ' ') || ' ', ' and older ') AS is_open,
           words[8] || if(is_open, ' and over', '') AS age_label,
           if(is_open, list_filter(words, lambda word: contains(word, '%'))[1], words[10]) AS rate_word
    FROM ({_SENTENCES}) WHERE topic = 'age'
), labelled AS (
    SELECT page_id, item_no, 'table' AS layout, age_label, rate FROM ({TABLE_ROWS})
    UNION ALL
    SELECT page_id, item_no, 'cards', age_label, {_RATE} FROM sentences
), bands AS (
    SELECT page_id, item_no, layout, try_cast(regexp_extract(age_label, '^[0-9]+') AS INT) AS min_age,
           coalesce(try_cast(regexp_extract(age_label, '[0-9]+$') AS INT), 120) AS max_age, rate
    FROM labelled WHERE regexp_full_match(age_label, '[0-9]{{1,3}}(–[0-9]{{1,3}}| and over)')
)
SELECT * FROM bands WHERE rate IS NOT NULL AND min_age <= max_age
"""

RATES_BY_AGE = f"""
SELECT page_id, age::INT AS age, max(item_no) AS item_no, arg_max(rate, item_no) AS rate
FROM ({AGE_BANDS}), unnest(generate_series(min_age, max_age)) AS ages(age) GROUP BY ALL
"""

SMOKING_RATES = f"""
WITH current_pages AS (
    SELECT page_id, layout FROM rate_pages WHERE area = 'national' AND http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY layout ORDER BY fetched_at DESC, page_id DESC) = 1
), sexes AS (
    SELECT sex, rate FROM ({RATES_BY_SEX}) JOIN current_pages USING (page_id)
)
SELECT age, max(rate) FILTER (layout = 'table') AS table_rate,
       max(rate) FILTER (layout = 'cards') AS cards_rate,
       (SELECT rate FROM sexes WHERE sex = 'men') AS men_rate,
       (SELECT rate FROM sexes WHERE sex = 'women') AS women_rate
FROM ({RATES_BY_AGE}) JOIN current_pages USING (page_id) GROUP BY age
"""
