"""Partition documents into shards of roughly equal byte size, with cheap rebalancing.

Each record is hashed into one of a fixed number of virtual slots, and a persisted map assigns each
slot to a shard. Rebalancing updates the map and saves it as a new version, so only records in
reassigned slots have to be rewritten. Records stay in the JVM; only one sum per slot is collected.

A record's size is the UTF-8 byte length of its text (0 for null) plus 8. The text determines the
slot, so duplicate texts share a shard. Only duplicates that would overload a shard are salted, by
ID.

Edge cases: null text is treated as empty, and a text is never split, however long. Rows with the
same ID and text, including null IDs, stay together and get consecutive positions. Ties between
slots or shards go to the lowest index. Empty input yields an empty manifest and a uniform map.
Extra columns are omitted from the manifest but kept in the output files, where an existing `shard`
column is overwritten.
"""

import heapq
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.llm.inputs import read_input
from cabinreel.operators.ranking import number_rows
from cabinreel.runtime.lineage import new_scratch_path, written_copy
from cabinreel.sources.versions import VersionedFolder

DEFAULT_NUM_SHARDS = 24
VIRTUAL_SLOTS = 4096
RECORD_OVERHEAD = 8

_LAYOUT_SCHEMA = "shards int, shard_of array<int>, spread_texts array<bigint>"


class ShardLayout(NamedTuple):
    """One version of the slot map: the shard for each slot, and the hashes of salted texts."""

    shards: int
    shard_of: list[int]
    spread_texts: list[int]

    def virtual_slot(self, text_hash: Column, record_id: Column) -> Column:
        """Return a record's virtual slot, salting hot text hashes with the record ID."""
        is_salted = text_hash.isin(self.spread_texts)
        slot_hash = F.when(is_salted, F.xxhash64(text_hash, record_id)).otherwise(
            text_hash
        )
        return F.pmod(slot_hash, len(self.shard_of)).cast("int")

    def shard(self, virtual_slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return F.from_json(F.lit(json.dumps(self.shard_of)), "array<int>")[virtual_slot]


class SlotMap:
    """A versioned slot-to-shard map, stored in `map_dir` (default: a new scratch path).

    The first version fixes the number of `slots`, which should be many times the shard count.
    """

    def __init__(
        self,
        spark: SparkSession,
        map_dir: str | None = None,
        slots: int = VIRTUAL_SLOTS,
    ):
        self._spark, self._slots = spark, slots
        self._folder = VersionedFolder(
            spark, map_dir or new_scratch_path(spark, "slot-map")
        )

    def versions(self) -> list[int]:
        """Return the stored version numbers, oldest first."""
        return [version.number for version in self._folder.finished()]

    def layout(self, version: int | None = None) -> ShardLayout:
        """Load a version, by default the latest. Slots are unassigned until the first is saved."""
        paths = {v.number: v.path for v in self._folder.finished()}
        if not paths and version is None:
            return ShardLayout(0, [-1] * self._slots, [])
        layout_df = self._spark.read.schema(_LAYOUT_SCHEMA).parquet(
            paths[version or max(paths)]
        )
        return ShardLayout(*layout_df.first())

    def rebalance(
        self, records: DataFrame, num_shards: int, tolerance: float = 0.01
    ) -> ShardLayout:
        """Rebalance the map for `records` and save a new version if it changed.

        `records` is the materialized output of `compute_record_metadata`. Slots are moved off a
        shard only if it exceeds the target size by more than `tolerance`.
        """
        previous = self.layout()
        if not 0 < num_shards <= len(previous.shard_of):
            raise ValueError(
                f"{len(previous.shard_of)} slots cannot make {num_shards} shards"
            )
        layout = previous._replace(shards=num_shards)
        weights = _slot_bytes(records, layout)
        if hot_hashes := _find_hot_text_hashes(records, layout, weights):
            layout = layout._replace(
                spread_texts=sorted({*layout.spread_texts, *hot_hashes})
            )
            weights = _slot_bytes(records, layout)
        layout = layout._replace(shard_of=_rebalance_slots(layout, weights, tolerance))
        if layout != previous:
            layout_struct = F.from_json(
                F.lit(json.dumps(layout._asdict())), _LAYOUT_SCHEMA
            )
            layout_df = self._spark.range(1, numPartitions=1).select(
                F.inline(F.array(layout_struct))
            )
            self._folder.add(layout_df, f"shards-{num_shards}")
        return layout


def compute_record_metadata(docs: DataFrame) -> DataFrame:
    """Return the document metadata needed for sharding: `doc_id, size, text_crc32, text_hash`."""
    return docs.select(
        "doc_id",
        (F.octet_length(_content_bytes()).cast("bigint") + RECORD_OVERHEAD).alias(
            "size"
        ),
        F.crc32(_content_bytes()).alias("text_crc32"),
        F.xxhash64(_content_bytes()).alias("text_hash"),
    )


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, num_shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Rebalance the map and return the manifest, one row per document.

    It contains `doc_id, size, text_crc32, virtual_slot, shard` and the document's `position` in its
    shard: contiguous from 0, ordered by virtual slot and then ID. No shard is sorted in one task.
    """
    # `copy` is a tiebreaker that lets the sort distribute even duplicate rows across tasks.
    tiebreaker = F.monotonically_increasing_id()
    records = written_copy(compute_record_metadata(docs).withColumn("copy", tiebreaker))
    layout = slot_map.rebalance(records, num_shards)
    slot = layout.virtual_slot(F.col("text_hash"), F.col("doc_id"))
    assigned = records.withColumns({"virtual_slot": slot, "shard": layout.shard(slot)})
    numbered = number_rows(
        assigned, ["shard", "virtual_slot", "doc_id", "text_hash", "copy"], "row"
    )
    shard_offsets = numbered.groupBy("shard").agg(F.min("row").alias("first_row"))
    # Safe to broadcast: there is only one offset per shard.
    return numbered.join(F.broadcast(shard_offsets), "shard").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        "row - first_row AS position",
    )


def write_shards(docs: DataFrame, layout: ShardLayout, output_dir: str) -> None:
    """Write full documents as Parquet to `<output_dir>/shard=<n>`, using many tasks per shard."""
    assigned = docs.withColumn("shard", _shard_of_document(layout))
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def find_moved_documents(
    docs: DataFrame, old_layout: ShardLayout, new_layout: ShardLayout
) -> DataFrame:
    """Return documents whose shard differs between two layouts, with `old_shard` and `shard`."""
    shard_cols = {
        "old_shard": _shard_of_document(old_layout),
        "shard": _shard_of_document(new_layout),
    }
    return docs.withColumns(shard_cols).filter("old_shard <> shard")


def _shard_of_document(layout: ShardLayout) -> Column:
    return layout.shard(
        layout.virtual_slot(F.xxhash64(_content_bytes()), F.col("doc_id"))
    )


def _content_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _slot_bytes(records: DataFrame, layout: ShardLayout) -> list[int]:
    slot = layout.virtual_slot(F.col("text_hash"), F.col("doc_id"))
    bytes_by_slot = dict(records.groupBy(slot).sum("size").collect())
    return [bytes_by_slot.get(slot, 0) for slot in range(len(layout.shard_of))]


def _find_hot_text_hashes(
    records: DataFrame, layout: ShardLayout, weights: Sequence[int]
) -> list[int]:
    """Return hot text hashes in slots above the target shard size (fewer than four per shard)."""
    target_size = sum(weights) / layout.shards
    hot_slots = [slot for slot, weight in enumerate(weights) if weight > target_size]
    candidates = records.filter(
        layout.virtual_slot(records.text_hash, records.doc_id).isin(hot_slots)
    )
    bytes_by_text = candidates.groupBy("text_hash").agg(F.sum("size").alias("size"))
    return [
        row.text_hash
        for row in bytes_by_text.filter(F.col("size") > target_size / 4).collect()
    ]


def _rebalance_slots(
    layout: ShardLayout, weights: Sequence[int], tolerance: float
) -> list[int]:
    """Release excess slots from overloaded shards, then greedily assign all unassigned slots.

    Slots are assigned largest first, each to the least loaded shard. One byte is added to every
    slot's weight so that empty slots are also distributed evenly.
    """
    weights = [weight + 1 for weight in weights]
    target_size = sum(weights) / layout.shards
    slot_to_shard = list(layout.shard_of)
    loads = dict.fromkeys(range(layout.shards), 0)
    for weight, shard in zip(weights, slot_to_shard):
        if shard in loads:
            loads[shard] += weight
    donor_shards = {
        shard for shard, load in loads.items() if load > target_size * (1 + tolerance)
    }
    if 0 in loads.values():
        donor_shards = set(loads)

    unassigned_slots = []
    for slot in sorted(range(len(weights)), key=lambda slot: -weights[slot]):
        shard = slot_to_shard[slot]
        if shard not in loads:
            unassigned_slots.append(slot)
        elif shard in donor_shards and loads[shard] - weights[slot] >= target_size:
            loads[shard] -= weights[slot]
            unassigned_slots.append(slot)
    load_heap = sorted((load, shard) for shard, load in loads.items())
    for slot in unassigned_slots:
        load, slot_to_shard[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], slot_to_shard[slot]))
    return slot_to_shard


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards, with `slot` as its position in it.

    `output_dir` stores the slot map. `grown_shard` is null because the stored map, rather than the
    ID, determines where a document goes when a shard is added.
    """
    return assign_shards(
        read_input(spark, data_dir), SlotMap(spark, output_dir)
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )
