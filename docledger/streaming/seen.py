"""Stateful stream deduplication, with state seeded from already stored keys.

Spark's built-in deduplication cannot be seeded with known keys and stores one state row per key.
This module stores one bit per key: a key is a name and a number, and 64 numbers share a bitmap.
Each state access from Python takes about a millisecond, so the bitmaps are hashed into shards, with
one state entry per shard. Entries have no TTL because duplicates can arrive arbitrarily late.
"""

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from docledger.operators.sequences import number_bit, build_number_bitmaps

SEED_SCHEMA = "name string, word int, bits bigint"
NUM_SHARDS = 2_048
_ENTRY_COLUMNS = ("bitmap", "bits", "offer")


class _BitmapDeduplicator(StatefulProcessor):
    """Deduplicate a shard. Seeds carry only `bits`; candidates have one bit and a JSON `offer`."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState(
            "seen", StructType().add("bitmaps", "string")
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        (old_state,) = self._state.get() or ("{}",)
        seen: dict[str, int] = json.loads(old_state)
        candidates: dict[tuple[str, int], str] = {}
        for batch in rows:
            for bitmap_key, bits, row_json in zip(
                *(batch[c].tolist() for c in _ENTRY_COLUMNS)
            ):
                if not row_json:
                    seen[bitmap_key] = seen.get(bitmap_key, 0) | bits
                elif (
                    existing := candidates.setdefault((bitmap_key, bits), row_json)
                ) != row_json:
                    candidates[bitmap_key, bits] = min(
                        row_json, existing, key=_parse_row_values
                    )
        new_rows = []
        for (bitmap_key, bit), row_json in candidates.items():
            if not seen.get(bitmap_key, 0) & bit:
                seen[bitmap_key] = seen.get(bitmap_key, 0) | bit
                new_rows.append(row_json)
        if (new_state := json.dumps(seen)) != old_state:
            self._state.update((new_state,))
        return iter([pd.DataFrame({"offer": new_rows})] if new_rows else [])


def _parse_row_values(offer: str) -> list:
    return list(json.loads(offer).values())


def _name(name_cols: Sequence[str]) -> Column:
    return to_json(array(*(col(name).cast("string") for name in name_cols)))


def build_seed_bitmaps(
    stored_df: DataFrame, name_cols: Sequence[str], number_col: str
) -> DataFrame:
    """Encode keys as `SEED_SCHEMA` bitmaps, combining duplicate and adjacent keys map-side."""
    keys = stored_df.dropna(subset=[*name_cols, number_col]).select(
        _name(name_cols).alias("name"), number_col
    )
    return build_number_bitmaps(keys, "name", number_col)


def deduplicate_stream(
    stream_df: DataFrame,
    name_cols: Sequence[str],
    number_col: str,
    seeds: DataFrame,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Emit the first row for each key, excluding keys in `seeds`, a stream of `SEED_SCHEMA` rows.

    A seed takes effect from the micro-batch it arrives in. Within a micro-batch, the row that sorts
    first is kept, so replays are deterministic. All columns must be non-null integers or strings.
    A task holds one shard in memory at a time. Changing `shards` requires a new checkpoint.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values(list(batch)).drop_duplicates(
                [*name_cols, number_col]
            )

    # The stateful operator has no map-side combine, so deduplicate first to limit hot-key skew.
    candidates = stream_df.mapInPandas(deduplicate_batches, stream_df.schema).select(
        _name(name_cols).alias("name"),
        shiftright(number_col, 6).alias("word"),
        number_bit(number_col).alias("bits"),
        to_json(struct(*stream_df.columns)).alias("offer"),
    )
    entries = candidates.unionByName(seeds.withColumn("offer", lit("")))
    entries = entries.withColumn("bitmap", concat_ws(" ", "word", "name"))
    shard = pmod(xxhash64("bitmap"), lit(shards)).alias("shard")
    sharded = entries.select(shard, *_ENTRY_COLUMNS).groupBy("shard")
    deduplicated = sharded.transformWithStateInPandas(
        _BitmapDeduplicator(), "offer string", "append", "none"
    )
    return deduplicated.select(inline(array(from_json("offer", stream_df.schema))))
