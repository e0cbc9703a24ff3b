"""Greedy maximum coverage, batching multiple exact greedy picks per pass over the data."""

from collections.abc import Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import materialize, written_copy

# A Venn region is a bigint bitmask, which caps the number of candidates. The safe count is a
# fallback small enough that all of its regions can always be collected.
_MAX_CANDIDATES = 62
_SAFE_CANDIDATE_COUNT = 16


class _Candidate(NamedTuple):
    """A set and its marginal gain, negated so that the best candidate sorts first."""

    negative_gain: int
    set_id: int


def greedy_cover(
    df: DataFrame,
    set_col: str,
    element_col: str,
    k: int,
    safe_count: int = _SAFE_CANDIDATE_COUNT,
) -> DataFrame:
    """Pick up to `k` sets by marginal gain and return `pick_no, <set_col>, gain, covered`.

    `df` must contain distinct (set, element) pairs. Ties are broken by the lowest id, and
    selection stops early when no set adds coverage.

    Each pass finds the top candidates and counts the elements in each region of their Venn
    diagram, collecting at most `2 ** safe_count` counts. These give the candidates' exact gains
    after any picks among them. Gains never increase, so the best candidate is the true greedy
    pick as long as it beats the best non-candidate's gain at the start of the pass.
    """
    uncovered = written_copy(df.select(set_col, element_col))
    element_join = SkewJoin(uncovered, element_col)
    selected: list[_Candidate] = []
    while len(selected) < k:
        guaranteed_picks = _iter_guaranteed_picks(
            uncovered, set_col, element_col, safe_count
        )
        batch = list(islice(guaranteed_picks, k - len(selected)))
        selected += batch
        if not batch or len(selected) == k:
            break
        is_selected = F.col(set_col).isin([candidate.set_id for candidate in batch])
        covered = uncovered.filter(is_selected).select(element_col).distinct()
        uncovered = materialize(element_join.look_up(uncovered, covered, "left_anti"))
    gains = [-candidate.negative_gain for candidate in selected]
    columns = {
        "pick_no": pa.array(range(1, len(selected) + 1), pa.int32()),
        set_col: pa.array([candidate.set_id for candidate in selected], pa.int64()),
        "gain": pa.array(gains, pa.int64()),
        "covered": pa.array(accumulate(gains), pa.int64()),
    }
    return df.sparkSession.createDataFrame(pa.table(columns))


def _iter_guaranteed_picks(
    uncovered: DataFrame, set_col: str, element_col: str, safe_count: int
) -> Iterator[_Candidate]:
    """Yield greedy picks for as long as no set outside the top candidates could beat them."""
    ranking = uncovered.groupBy(set_col).count().orderBy(F.desc("count"), set_col)
    candidates = [
        _Candidate(-gain, set_id) for set_id, gain in ranking.take(_MAX_CANDIDATES + 1)
    ]
    if not candidates:
        return
    max_regions = 2**safe_count
    for num_candidates in (_MAX_CANDIDATES, safe_count):
        top_ids = [candidate.set_id for candidate in candidates[:num_candidates]]
        regions = (
            _count_venn_regions(uncovered, set_col, element_col, top_ids)
            .limit(max_regions)
            .toArrow()
        )
        if len(regions) < max_regions:
            break
    best_excluded = (
        candidates[num_candidates] if len(candidates) > num_candidates else None
    )
    masks, sizes = (column.to_numpy() for column in regions.columns)
    while len(masks):
        best_candidate, bit = min(
            (_Candidate(-int(sizes @ (masks >> bit & 1)), set_id), bit)
            for bit, set_id in enumerate(top_ids)
        )
        if best_excluded is not None and best_excluded < best_candidate:
            return
        yield best_candidate
        is_uncovered = masks >> bit & 1 == 0
        masks, sizes = masks[is_uncovered], sizes[is_uncovered]


def _count_venn_regions(
    df: DataFrame, set_col: str, element_col: str, set_ids: list[int]
) -> DataFrame:
    """Count elements by the exact combination of `set_ids` they belong to, encoded as a bitmask."""
    id_literals = ", ".join(f"{set_id}L" for set_id in set_ids)
    bit_expr = (
        f"shiftleft(1L, int(array_position(array({id_literals}), {set_col})) - 1)"
    )
    return (
        df.filter(f"{set_col} IN ({id_literals})")
        .groupBy(element_col)
        .agg(F.expr(f"bit_or({bit_expr}) AS region"))
        .groupBy("region")
        .count()
    )
