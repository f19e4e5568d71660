"""Sharding with a fixed number of virtual slots.

Each document has a stable hash assignment to one of a few thousand slots. A small versioned map assigns slots to
shards. Rebalancing updates this map, so only documents in reassigned slots move. Rows are processed entirely with
native Spark functions, and planning needs only the total size of each slot.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from revlake.functions import named, unique_column_names
from revlake.llm.prefix_sums import hash_range, with_prefix_sum
from revlake.llm.tables import row_hash
from revlake.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, where `owners` holds the shard of each slot.

    Slots are assigned by text hash, so identical texts are co-located. `spread` holds the hashes of skewed texts that
    have too many duplicates to co-locate. Only these are salted by id to distribute them across all slots.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    spread: tuple[int, ...] = ()

    def slot(self) -> Column:
        """Return a document's virtual slot."""
        hash_value = when(_text_hash().isin(*self.spread), row_hash()).otherwise(
            _text_hash()
        )
        return pmod(hash_value, lit(len(self.owners))).cast("int")

    def shard(self, slot: Column) -> Column:
        """Return the shard that owns `slot`."""
        return get(from_json(lit(json.dumps(self.owners)), "array<int>"), slot)


class SlotMapStore:
    """Stores slot map versions as JSON files in a directory. Versions are immutable and published atomically."""

    def __init__(self, spark: SparkSession, directory: str):
        self._files = HadoopFileSystem(spark, directory)
        self._folder = directory

    def versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._files.names(self._folder)
            if name.endswith(".json")
        ]

    def read(self, version: int) -> SlotMap:
        fields = json.loads(self._files.read_text(self._path(version)))
        return SlotMap(
            version, fields["shards"], tuple(fields["owners"]), tuple(fields["spread"])
        )

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(max(versions)) if versions else None

    def publish(self, slot_map: SlotMap) -> None:
        self._files.publish_text(
            self._path(slot_map.version), json.dumps(asdict(slot_map))
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:06d}.json"


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def rebalance(
    docs: DataFrame,
    map_store: SlotMapStore,
    num_shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return a slot map that balances `docs` across `num_shards` shards, publishing it if it differs from the latest.

    Slots are moved only while shard sizes in bytes differ by more than `tolerance` times their mean. If a large group
    of duplicates keeps a shard overloaded, that group is salted. `slots` applies only to the first version. Shards may
    remain unbalanced if a single document, or a set of identical rows, exceeds the target shard size.
    """
    latest = map_store.latest()
    new_map = latest or SlotMap(0, 0, (-1,) * slots)
    if not 1 <= num_shards <= len(new_map.owners):
        raise ValueError(
            f"The number of shards must lie between 1 and the {len(new_map.owners)} slots."
        )
    while True:
        sizes = _compute_slot_sizes(docs, new_map)
        max_imbalance = tolerance * sum(sizes) / num_shards
        owners, loads = _balance_slots(sizes, new_map.owners, num_shards, max_imbalance)
        max_load, skew_threshold = sum(sizes) / num_shards + max_imbalance, max(
            max_imbalance, sum(sizes) / len(sizes)
        )
        hot_slots = [
            slot
            for slot, owner in enumerate(owners)
            if loads[owner] > max_load and sizes[slot] > skew_threshold
        ]
        hot_keys = (
            _find_skewed_text_hashes(
                docs.filter(new_map.slot().isin(hot_slots)), skew_threshold
            )
            if hot_slots
            else set()
        )
        if hot_keys <= set(new_map.spread):
            break
        new_map = replace(new_map, spread=tuple(sorted(hot_keys.union(new_map.spread))))
    new_map = replace(new_map, shards=num_shards, owners=tuple(owners))
    if new_map != latest:
        new_map = replace(new_map, version=new_map.version + 1)
        map_store.publish(new_map)
    return new_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each row's `virtual_slot`, `shard` and `position` in the shard (zero-based, contiguous, in hash order).

    Null text is treated as empty, and a null `doc_id` gets no special handling. Duplicate rows get consecutive
    positions. Input columns are preserved, except that the three new columns overwrite any with the same name.
    Empty input produces empty output.
    """
    slot, shard, bucket, sort_key, increment, position = unique_column_names(
        docs, "slot", "shard", "block", "order", "one", "position"
    )
    df = docs.withColumns(
        {slot: slot_map.slot(), sort_key: row_hash(), increment: lit(1).cast("long")}
    )
    df = df.withColumns(
        {
            shard: slot_map.shard(col(slot)),
            bucket: hash_range(docs.sparkSession, col(sort_key)),
        }
    )
    output_cols = {"virtual_slot": slot, "shard": shard, "position": position}
    return with_prefix_sum(df, shard, [bucket, sort_key], increment, position).select(
        *map(named, docs.drop(*output_cols).columns),
        *(col(column).alias(name) for name, column in output_cols.items()),
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write rows to a new `output_dir`, partitioned by `shard`. Within a shard, file names sort in position order."""
    sorted_docs = sharded_docs.repartitionByRange(
        "shard", "position"
    ).sortWithinPartitions("shard", "position")
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _text_hash() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _find_skewed_text_hashes(docs: DataFrame, threshold: float) -> set[int]:
    """Return the hashes of duplicated texts whose total size exceeds `threshold` bytes.

    If `threshold` is at least the mean slot size, fewer hashes are collected than there are slots.
    """
    groups = docs.groupBy(_text_hash()).agg(
        F.sum(stored_size()).alias("size"), count("*").alias("copies")
    )
    return {
        text_hash
        for text_hash, *_ in groups.filter(
            (col("size") > threshold) & (col("copies") > 1)
        ).collect()
    }


def _compute_slot_sizes(docs: DataFrame, slot_map: SlotMap) -> list[int]:
    size_by_slot = dict(
        docs.groupBy(slot_map.slot()).agg(F.sum(stored_size())).collect()
    )
    return [size_by_slot.get(slot, 0) for slot in range(len(slot_map.owners))]


def _balance_slots(
    sizes: Sequence[int],
    old_owners: Sequence[int],
    num_shards: int,
    max_imbalance: float,
) -> tuple[list[int], list[int]]:
    """Greedily balance the slots, returning each slot's new owner and each shard's load in bytes.

    Unassigned slots go to the least loaded shard, largest first. Slots are then moved from the most loaded shard to
    the least loaded one.
    """
    owners = list(old_owners)
    loads = [0] * num_shards
    round_robin = cycle(range(num_shards))
    for slot in sorted(
        range(len(sizes)),
        key=lambda slot: (not 0 <= old_owners[slot] < num_shards, -sizes[slot]),
    ):
        if not 0 <= owners[slot] < num_shards:
            owners[slot] = loads.index(min(loads)) if sizes[slot] else next(round_robin)
        loads[owners[slot]] += sizes[slot]
    while (imbalance := max(loads) - min(loads)) > max_imbalance:
        src_shard, dst_shard = loads.index(max(loads)), loads.index(min(loads))
        movable_slots = [
            slot
            for slot, owner in enumerate(owners)
            if owner == src_shard and 0 < sizes[slot] < imbalance
        ]
        if not movable_slots:
            break
        ideal_size = min(
            loads[src_shard] - sum(loads) / num_shards,
            sum(loads) / num_shards - loads[dst_shard],
        )
        slot = min(movable_slots, key=lambda slot: abs(sizes[slot] - ideal_size))
        owners[slot] = dst_shard
        loads[src_shard] -= sizes[slot]
        loads[dst_shard] += sizes[slot]
    return owners, loads
