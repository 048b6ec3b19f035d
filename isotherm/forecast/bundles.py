"""Pack readings into per-station bundles so joins process one row per bundle, not per reading.

A bundle is a row with a reading count ``n`` and the columns ``days``, ``hours`` and ``labels``, each
a binary block of packed numbers. Like a partial aggregation, bundling runs within each task without
a shuffle. Row order affects bundle sizes, but never which readings are included.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from isotherm.operators.stations import with_position
from isotherm.session import batching_by_rows, materialize

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 256
# Each scan waits for its slowest task. Smaller row groups allow more even splits, reducing skew.
SMALL_ROW_GROUPS = {"parquet.block.size": str(2 << 20)}

_READINGS_HELD = 2**19


def encode_blocks(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode ``values`` as an Arrow array of binary blocks beginning at ``starts`` (zero-copy)."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def decode_blocks(blocks: pa.Array, kind: str) -> np.ndarray:
    """Decode binary blocks into a flat NumPy array of dtype ``kind`` (zero-copy)."""
    blocks = blocks.cast(pa.large_binary())
    _, offsets, data_buffer = blocks.buffers()
    offsets = np.frombuffer(offsets, np.int64, blocks.offset + len(blocks) + 1)[
        blocks.offset :
    ]
    return np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(kind)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered_batches, n_buffered_rows = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= _READINGS_HELD:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffered_batches)


def _bundle_by_station(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for readings in _coalesce_batches(batches):
        stations = readings["station"].combine_chunks()
        codes = stations.dictionary_encode().indices.to_numpy()
        order, counts = codes.argsort(kind="stable"), np.bincount(codes)
        starts = np.union1d(counts.cumsum() - counts, np.arange(0, len(codes), BLOCK))
        sizes = np.diff(starts, append=len(codes))
        blocks = (
            encode_blocks(column.to_numpy().take(order), starts)
            for column in readings.columns[1:]
        )
        names = ["station", "n", *readings.column_names[1:]]
        yield pa.record_batch([stations.take(order[starts]), sizes, *blocks], names)


def build_located_bundles(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Materialize complete readings as bundles and join each station's ``lat`` and ``lon``.

    Readings from unknown stations are dropped.
    """
    numeric_exprs = [
        "unix_date(obs_date) AS days",
        "int(obs_hour) AS hours",
        "double(temp_c) AS labels",
    ]
    station_type = readings.schema["station"].dataType.simpleString()
    schema = (
        f"station {station_type}, n bigint, days binary, hours binary, labels binary"
    )
    with batching_by_rows(readings.sparkSession):
        bundles = readings.selectExpr("station", *numeric_exprs).mapInArrow(
            _bundle_by_station, schema
        )
        bundles = materialize(bundles, "bundles", SMALL_ROW_GROUPS)
    return with_position(bundles, materialize(positions, "positions"))


def is_bundled(history: DataFrame) -> bool:
    """Return whether ``history`` contains bundles rather than individual readings."""
    return "obs_date" not in history.columns


def value_counts(bundles: DataFrame) -> DataFrame:
    """Return partial reading counts ``n`` by date, by hour and by position.

    Each row populates one of these groupings and leaves the other key columns null.
    """

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            count_tables = [pa.table(batch.select(["n", "lat", "lon"]))]
            for name in ("days", "hours"):
                column_counts = pa.array(
                    decode_blocks(batch[name], "<i4")
                ).value_counts()
                count_tables.append(pa.table(column_counts.flatten(), [name, "n"]))
            yield from pa.concat_tables(
                count_tables, promote_options="default"
            ).to_batches()

    projected_df = bundles.selectExpr(
        "n", "double(lat) AS lat", "double(lon) AS lon", "days", "hours"
    )
    counts = projected_df.mapInArrow(
        count_values, "n bigint, lat double, lon double, days int, hours int"
    )
    time_exprs = ["date_from_unix_date(days) AS obs_date", "hours AS obs_hour"]
    return counts.selectExpr("n", *time_exprs, "lat", "lon")


def factorize_dates(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Dictionary-encode the dates in a batch of bundles.

    Return year, month and day arrays for the distinct dates, and each reading's index into them.
    """
    encoded = pa.array(decode_blocks(batch["days"], "<i4")).dictionary_encode()
    days = encoded.dictionary.to_numpy().astype("datetime64[D]")
    months = days.astype("datetime64[M]")
    years_since_epoch, month_indices = np.divmod(months.astype(np.int64), 12)
    date_parts = [
        years_since_epoch + 1970,
        month_indices + 1,
        (days - months).astype(np.int64) + 1,
    ]
    return date_parts, encoded.indices.to_numpy()
