"""Pack small fixed-size records into binary packets for shuffling, with one row per sender and target.

A corpus produces a record every few dozen bytes, so shuffling one row per record would cost more than the text itself.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import to_byte_buffer, from_byte_buffer, run_starts

PACKET_SCHEMA = "target long, records binary"


def pack(records: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Group records by target and serialize each group into one row."""
    order = np.argsort(targets, kind="stable")
    starts = run_starts(targets[order])
    offsets = np.append(starts, len(records)) * records.itemsize
    packed = from_byte_buffer(records.take(order).view(np.uint8), offsets)
    return pa.record_batch(
        {"target": targets[order[starts]].astype(np.int64), "records": packed}
    )


def unpack(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all packets into a single array of records."""
    if packets.num_rows == 0:
        return np.empty(0, dtype)
    return to_byte_buffer(packets["records"].combine_chunks())[0].view(dtype)


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field. Fields after the first may be scalars."""
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records
