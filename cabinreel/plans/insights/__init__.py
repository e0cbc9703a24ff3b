"""Rating analytics for genres, releases, movies, tags and the audience."""
