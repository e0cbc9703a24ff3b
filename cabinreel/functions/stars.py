"""Business rules for ratings: the valid scale, the like threshold and hidden gem criteria."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0


def is_valid_rating(rating: Column) -> Column:
    """Return whether a rating is one of the ten half-star values, or null for a null rating."""
    return rating.between(MIN_RATING, MAX_RATING) & (rating % 0.5 == 0)


def clip_rating(value: Column) -> Column:
    """Clip a non-null value to the rating range."""
    return F.least(F.greatest(value, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def is_liked(rating_col: str = "rating") -> Column:
    """Return whether a rating is at or above `LIKE_THRESHOLD`."""
    return F.col(rating_col) >= LIKE_THRESHOLD


@dataclass(frozen=True)
class HiddenGemRule:
    """Hidden gem thresholds: a high mean from enough ratings to be reliable, but not popular."""

    min_ratings: int = 5
    max_ratings: int = 49
    mean_above: float = 4.0

    def holds(
        self, count_col: str = "rating_count", mean_col: str = "avg_rating"
    ) -> Column:
        """Return whether a movie's rating count and mean meet the thresholds. Never null."""
        is_count_in_range = F.col(count_col).between(self.min_ratings, self.max_ratings)
        return F.coalesce(
            is_count_in_range & (F.col(mean_col) > self.mean_above), F.lit(False)
        )


GEMS = HiddenGemRule()
