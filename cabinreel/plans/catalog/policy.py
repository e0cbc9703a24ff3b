"""Configuration for catalog selection."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from cabinreel.functions.stars import GEMS, HiddenGemRule
from cabinreel.plans.insights.releases import RECENT_YEARS

# Slots per genre in the fill section, 80 in total.
GENRE_QUOTAS = {
    "Drama": 12,
    "Comedy": 12,
    "Action": 10,
    "Thriller": 8,
    "Adventure": 7,
    "Romance": 6,
    "Sci-Fi": 6,
    "Crime": 6,
    "Children": 5,
    "Fantasy": 4,
    "Documentary": 2,
    "Film-Noir": 2,
}


@dataclass(frozen=True)
class CatalogPolicy:
    """Section sizes, genre quotas and score weights for quality and popularity."""

    recent_slots: int = 10
    recent_min_ratings: int = 10
    recent_years: int = RECENT_YEARS
    gem_slots: int = 10
    gem_rule: HiddenGemRule = GEMS
    quotas: Mapping[str, int] = field(default_factory=GENRE_QUOTAS.copy)
    quality_weight: float = 0.6
    popularity_weight: float = 0.4

    def __post_init__(self):
        if min(self.recent_slots, self.gem_slots, *self.quotas.values()) < 0:
            raise ValueError("slots and quotas cannot be negative")

    @property
    def fill_slots(self) -> int:
        """The size of the fill section."""
        return sum(self.quotas.values())

    @property
    def size(self) -> int:
        """The maximum number of movies in the catalog."""
        return self.recent_slots + self.gem_slots + self.fill_slots


DEFAULT_POLICY = CatalogPolicy()
