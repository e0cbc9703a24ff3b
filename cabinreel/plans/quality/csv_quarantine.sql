WITH formats (table_name, fields, required, integer_places) AS (
    VALUES ('movies', 3, 3, [1]), ('links', 3, 2, [1, 2, 3]),
        ('ratings', 4, 4, [1, 2, 4]), ('tags', 4, 4, [1, 2, 4])
)
SELECT table_name, file_id, line_no,
    CASE
        WHEN len(texts) <> fields THEN 'field_count'
        WHEN list_count(texts[:required]) < required THEN 'missing_value'
        WHEN len([i FOR i IN integer_places IF texts[i] IS NOT NULL AND integers[i] IS NULL]) > 0
            OR (table_name = 'ratings' AND decimals[3] IS NULL) THEN 'bad_number'
        WHEN table_name = 'ratings'
            AND decimals[3] NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'bad_rating'
        WHEN integers[4] < 0 THEN 'bad_time'
    END AS reason,
    raw_line
FROM {{csv_records}} JOIN formats USING (table_name)
WHERE reason IS NOT NULL
