-- Every record line, with its fields as text, as integers and as decimal numbers.
WITH lines AS (
    SELECT 'movies' AS table_name, file_id, line_no, raw_line FROM movies_csv
    UNION ALL SELECT 'ratings', file_id, line_no, raw_line FROM ratings_csv
    UNION ALL SELECT 'tags', file_id, line_no, raw_line FROM tags_csv
    UNION ALL SELECT 'links', file_id, line_no, raw_line FROM links_csv
),
split AS (
    SELECT *, [
        nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS texts
    FROM lines
    WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
)
SELECT *,
    [
        if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS BIGINT), NULL) FOR t IN texts
    ] AS integers,
    [
        if(regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?'), try_cast(t AS DOUBLE), NULL)
        FOR t IN texts
    ] AS decimals
FROM split
