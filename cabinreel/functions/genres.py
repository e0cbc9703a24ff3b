"""Column expressions for genre labels, stored as one pipe-separated string per movie."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder for a movie without genres, and the labels defined by the export format.
NO_GENRES = "(no genres listed)"
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)


def split_genres(genres: Column | str = "genres") -> Column:
    """Split genres into an array, preserving duplicate, empty and nonstandard labels."""
    return F.array_remove(F.split(genres, r"\|"), NO_GENRES)


def distinct_genres(genres: Column | str = "genres") -> Column:
    """Return a movie's distinct genre labels."""
    return F.array_distinct(split_genres(genres))


def matching_genres(labels: Iterable[str], genres: Column | str = "genres") -> Column:
    """Intersect a movie's distinct genres with `labels`. Null input gives an empty array."""
    target_genres = split_genres(F.lit("|".join([NO_GENRES, *labels])))
    return F.array_intersect(F.coalesce(split_genres(genres), F.array()), target_genres)


def genre_bitmask(genres: Column | str = "genres") -> Column:
    """Encode a movie's genres as a bitmask, where bit `i` represents `STANDARD_GENRES[i]`."""
    standard_genres = F.split(F.lit("|".join(STANDARD_GENRES)), r"\|")

    def set_genre_bit(mask: Column, label: Column) -> Column:
        return mask + F.pow(2, F.array_position(standard_genres, label) - 1).cast("int")

    return F.aggregate(
        matching_genres(STANDARD_GENRES, genres), F.lit(0), set_genre_bit
    )


def genres_with_rollup(genres: Column | str = "genres") -> Column:
    """Return a movie's distinct genres plus a null rollup key that counts it once in the total."""
    return F.array_append(F.coalesce(distinct_genres(genres), F.array()), None)
