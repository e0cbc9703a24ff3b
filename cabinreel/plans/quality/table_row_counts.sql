SELECT 'movies' AS table_name, count(*) AS row_count FROM movies
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'links', count(*) FROM links
