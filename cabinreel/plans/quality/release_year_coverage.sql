SELECT count(release_year) AS parsed_years, count(*) - count(release_year) AS unparsed_years
FROM {{silver_movie_years}}
