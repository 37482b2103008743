"""Serialize the rows of a batch into one compressed bundle per destination task.

Shuffle compression works on row-oriented data, which is ineffective for vectors. A bundle is lossless columnar Parquet,
so shuffled vectors are about as compact as they are in storage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

BUNDLE_SCHEMA = "task int, bundle binary"

# Dictionary encoding only inflates high-cardinality columns, so fall back to plain encoding at this dictionary size.
_DICTIONARY_BYTES = 4096


def bundle_by_task(
    task_ids: np.ndarray, take_rows: Callable[[np.ndarray], pa.RecordBatch]
) -> pa.RecordBatch:
    """Build one bundle per distinct task from the rows that `take_rows` returns for its indices in `task_ids`."""
    order = np.argsort(task_ids, kind="stable")
    unique_task_ids, starts = np.unique(task_ids[order], return_index=True)
    bundles = [
        _serialize_compressed(take_rows(indices))
        for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "task": unique_task_ids.astype(np.int32),
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def unbundled(bundle: bytes) -> pa.RecordBatch:
    """Deserialize a bundle into a record batch."""
    (batch,) = (
        pq.ParquetFile(pa.BufferReader(bundle))
        .read(use_threads=False)
        .combine_chunks()
        .to_batches()
    )
    return batch


def _serialize_compressed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = dict(
        dictionary_pagesize_limit=_DICTIONARY_BYTES,
        write_statistics=False,
        store_schema=False,
    )
    pq.write_table(pa.table(batch), sink, compression="zstd", **options)
    return sink.getvalue().to_pybytes()
