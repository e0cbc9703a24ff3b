"""Small edge-case input tables covering ties, nulls and boundary values.

All titles, tags and malformed CSV lines are synthetic test data.
"""

import csv
import io
import random

NEW_YEAR_2024 = 1_704_067_200
DAY = 86_400

_TITLES = (
    "Plain {n} (2023)",
    "Plain {n} (2024)",
    "Old {n} (1987)",
    'Say "Hi", Zoé {n} (2023)',
    "Twice (2024) {n} (2024) \t",
    "Tight{n}(2023)",
    "Far {n} (9999)",
    "Early {n} (0007)",
    "Range {n} (1994-1996)",
    "(2023) First {n}",
    "Wide {n} (２０２３)",
    "No-break {n} (2023)\u00a0",
    "Separator {n} (2023)\u2028",
    "Back\\slash {n} (2001)",
    " SAME name (2001)",
    "same NAME (2001) ",
    "  ",
    None,
)
_LABELS = (
    *("Drama", "Comedy", "Action") * 4,
    *("Thriller", "Adventure", "Romance", "Sci-Fi", "Crime", "Children", "Fantasy") * 2,
    *("Documentary", "Film-Noir", "Western", "War", "Horror", "Musical"),
    *("", " Drama", "drama", "Children's", "(no genres listed)", "\U0001f3ac", "Ａ"),
)
_TAGS = ("funny", " Funny ", "FUNNY", "slow  burn", "\tslow", "caf\u00e9", "cafe\u0301")
_EDGE_CASE_TAGS = ('a "quote", too', "x" * 5000, "", "   ", None)
_RATING_VALUES = (*(half / 2 for half in range(1, 11)), 4.0, 4.5, 5.0, None, 3.25)
_MALFORMED_LINES = (
    "",
    "   ",
    "\t",
    " \x01",
    "7",
    ",,,",
    ",,",
    "1,2,3,4,5,6",
    '"1","2","3","4"',
    '1,2,"3,5",4',
    "1,2,NaN,4",
    "1,2,4d,4",
    "1,2,1e0,4",
    "1,2,4.,4",
    "1,2,7.0,4",
    "1,2,+4.50,-1",
    "1, 2,4.0,4",
    "1.0,2,4.0,4",
    "１,2,4.0,4",
    "9223372036854775808,2,4.0,4",
    "-9223372036854775808,+2,007",
    '1,2,"",4',
    "1,2,   ,4",
    "userId,movieId,rating,timestamp",
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = random.Random(seed)
    movie_ids = [-(2**63), -5, 0, 2**63 - 1, *range(2**33, 2**33 + 136)]
    user_ids = [-(2**63), -1, 0, 2**63 - 1, *range(2**40, 2**40 + 96)]
    catalog_ids = movie_ids[:6] + movie_ids[9:]
    ratings = _ratings(rng, user_ids, movie_ids[:-6])
    tables = {
        "movies": [_generate_movie(rng, movie) for movie in catalog_ids],
        "ratings": ratings,
        "tags": _generate_tags(rng, ratings, movie_ids),
        "links": [
            (movie, rng.randrange(400), rng.choice([None, rng.randrange(400)]))
            for movie in movie_ids[3:]
        ],
    }
    return {
        **tables,
        "rating_updates": _generate_rating_updates(rng, ratings, [*movie_ids, 77]),
        "movie_updates": _generate_movie_updates(rng, [*movie_ids[:20], 77]),
        **{
            f"{name}_csv": _generate_csv_lines(rng, rows)
            for name, rows in tables.items()
        },
    }


def _generate_movie(rng: random.Random, movie: int) -> tuple:
    title = rng.choice(_TITLES)
    genres = (
        "|".join(rng.choices(_LABELS, k=rng.randrange(5)))
        if rng.random() < 0.9
        else None
    )
    return movie, title and title.format(n=movie % 1000), genres


def _generate_epoch_s(rng: random.Random) -> int | None:
    if rng.random() < 0.06:
        return rng.choice([None, None, -1, 0, -DAY - 1])
    day_start = NEW_YEAR_2024 + DAY * rng.choice([-365, 0, rng.randrange(-800, 30)])
    return day_start + rng.choice(
        [-1, 0, 59, 60, 1800, 3601, rng.randrange(DAY), rng.randrange(DAY)]
    )


def _ratings(rng: random.Random, users: list[int], movies: list[int]) -> list[tuple]:
    rows = [
        (
            user,
            rng.choice(movies[:pool_size]),
            rng.choice(_RATING_VALUES),
            _generate_epoch_s(rng),
        )
        for user in users
        for _ in range(rng.choice([1, 3, 8, 20, 55]))
        for pool_size in [rng.choice([25, 25, 100])]
    ]
    top_rated = movies[100:128]
    uniform = movies[128]
    only_null = movies[129]
    review_bombed = movies[130]
    for movie in top_rated:
        raters = rng.sample(users, rng.choice([4, 5, 5, 6, 12]))
        rows += [
            (user, movie, rng.choice([4.0, 4.0, 4.5]), _generate_epoch_s(rng))
            for user in raters
        ]
    rows += [(user, uniform, 3.0, _generate_epoch_s(rng)) for user in users[:15]]
    rows += [(1, only_null, None, NEW_YEAR_2024 + 40 * DAY), (2, only_null, None, None)]
    rows += [(user, review_bombed, 4.5, NEW_YEAR_2024 - 1) for user in users[:10]]
    rows += [(user, review_bombed, 0.5, NEW_YEAR_2024) for user in users[10:20]]
    rows += [(3, movies[131], 10.0, 5), (3, movies[132], -1.0, 5)]
    # A bot that rates one movie per second, and a chain of accounts rating exactly a minute apart.
    rows += [
        (4, movie, 4.0, NEW_YEAR_2024 + 9 * DAY + n)
        for n, movie in enumerate(movies[:128])
    ]
    for account_idx in range(6):
        start = NEW_YEAR_2024 + 11 * DAY + 60 * account_idx
        rated_movies = enumerate(movies[30 : 50 + account_idx // 2 * 3])
        rows += [
            (10 + account_idx, movie, 5.0, start + 500 * n) for n, movie in rated_movies
        ]
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _generate_tags(
    rng: random.Random, ratings: list[tuple], movies: list[int]
) -> list[tuple]:
    rows = [
        (5, movie, rng.choice(_TAGS), _generate_epoch_s(rng)) for movie in movies[-3:]
    ]
    for user, movie, _, epoch_s in rng.choices(ratings, k=400):
        lag = rng.choice([-601, -600, -1, 0, 600, 601, 400 * DAY])
        tag_epoch_s = None if epoch_s is None else epoch_s + lag
        rows.append((user, movie, rng.choice(_TAGS + _EDGE_CASE_TAGS), tag_epoch_s))
    return rows + rng.choices(rows, k=40)


def _generate_rating_updates(
    rng: random.Random, ratings: list[tuple], movies: list[int]
) -> list[tuple]:
    rows = [(6, movies[0], None, None, 1), (6, movies[0], None, None, 2)]
    for user, movie, rating, epoch_s in rng.choices(ratings[:60], k=300):
        rows.append(
            (
                user,
                rng.choice([movie, movie, movies[-1], rng.choice(movies)]),
                rng.choice([rating, rng.choice(_RATING_VALUES)]),
                rng.choice([epoch_s, _generate_epoch_s(rng)]),
                rng.choice([2, 3, 10]),
            )
        )
    return rows


def _generate_movie_updates(rng: random.Random, movies: list[int]) -> list[tuple]:
    rows = [
        (*_generate_movie(rng, movie), batch)
        for batch in (2, 7, 10)
        for movie in rng.sample(movies, 12)
    ]
    return rows + rows[:5]


def _generate_csv_lines(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    lines = list(_MALFORMED_LINES)
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        lines.append(buffer.getvalue())
    rng.shuffle(lines)
    files = {1: lines[::2], 2**40: lines[1::2], 3: []}
    return [
        (file_id, line_no, line)
        for file_id, body in files.items()
        for line_no, line in enumerate(
            ["userId,movieId,rating,timestamp", *body], start=1
        )
    ]
