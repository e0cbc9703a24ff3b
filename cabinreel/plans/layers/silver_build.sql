SELECT raw_rows, kept_rows, removed_rows, earliest, latest,
    (SELECT count(*) FROM tags) AS tag_rows,
    movie_rows, bridge_rows, parsed_years, unparsed_years
FROM {{duplicate_audit}}
POSITIONAL JOIN {{rating_time_range}}
POSITIONAL JOIN {{genre_fanout}}
POSITIONAL JOIN {{release_year_coverage}}
