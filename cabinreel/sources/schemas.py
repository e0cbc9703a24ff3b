"""Explicit schemas for the input tables. Schemas are never inferred."""

_MOVIE_COLUMNS = {"movie_id": "bigint", "title": "string", "genres": "string"}
_RATING_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "epoch_s": "bigint",
}
_TAG_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "tag": "string",
    "epoch_s": "bigint",
}
_LINK_COLUMNS = {"movie_id": "bigint", "imdb_id": "bigint", "tmdb_id": "bigint"}
_CSV_LINE_COLUMNS = {"file_id": "bigint", "line_no": "bigint", "raw_line": "string"}

COLUMNS = {
    "movies": _MOVIE_COLUMNS,
    "ratings": _RATING_COLUMNS,
    "tags": _TAG_COLUMNS,
    "links": _LINK_COLUMNS,
    "movie_updates": {**_MOVIE_COLUMNS, "batch_no": "int"},
    "rating_updates": {**_RATING_COLUMNS, "batch_no": "int"},
    "movies_csv": _CSV_LINE_COLUMNS,
    "ratings_csv": _CSV_LINE_COLUMNS,
    "tags_csv": _CSV_LINE_COLUMNS,
    "links_csv": _CSV_LINE_COLUMNS,
}

# The tables in an export, and the only nullable column in the export format.
EXPORT_TABLES = ("movies", "ratings", "tags", "links")
OPTIONAL_COLUMNS = ("tmdb_id",)

# A user has one current rating per movie: the latest, with same-second ties going to the highest.
RATING_KEY = ("user_id", "movie_id")
RATING_VERSION_COLUMNS = ("epoch_s", "rating")


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def required_columns(table: str) -> list[str]:
    """Return the table's columns that must not be null."""
    return [name for name in COLUMNS[table] if name not in OPTIONAL_COLUMNS]
