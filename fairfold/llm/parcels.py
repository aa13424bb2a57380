"""Bulk shuffle of numeric data: each row is a message of packed arrays with all that one corpus block sends another.

A shuffled row costs tens of bytes and about a microsecond, which is too expensive to pay per token. Inside a message a
token costs a few bytes. As with the blocks in MLlib's ALS, a response lists its values in request order, so it needs no
keys. Messages shrink as the number of blocks grows, so large corpora should use larger blocks.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fairfold.llm.arrays import lengths_to_offsets, runs
from fairfold.session import get_shuffle_partitions

# Starting a Python task costs as much as processing a small inbox, so tasks take several once every core has one.
ADDRESSES_PER_TASK = 12
MESSAGE_SCHEMA = "address int, sender int, kind string, size bigint, data binary"
_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int32(),
        "sender": pa.int32(),
        "kind": pa.string(),
        "size": pa.int64(),
        "data": pa.binary(),
    }
)


class Message(NamedTuple):
    """Arrays sent to an address. When serialized, the ``size`` column is the length of the first array's last axis."""

    address: int
    sender: int
    kind: str
    arrays: Sequence[np.ndarray]


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Split arrays into byte planes, least significant first, drop the unused high planes, and compress the rest."""
    layout, planes = [], []
    for array in map(np.ascontiguousarray, arrays):
        n_planes = math.ceil(
            int(array.view(f"u{array.itemsize}").max(initial=0)).bit_length() / 8
        )
        layout.append((array.dtype.str, array.shape, n_planes))
        planes += [
            array.reshape(-1).view(np.uint8)[plane :: array.itemsize].copy()
            for plane in range(n_planes)
        ]
    return (
        json.dumps(layout).encode()
        + b"\n"
        + pa.compress(b"".join(planes), "zstd", asbytes=True)
    )


def unpack(data: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`pack`."""
    header, _, body = data.partition(b"\n")
    layout = json.loads(header)
    n_bytes = sum(math.prod(shape) * n_planes for _, shape, n_planes in layout)
    planes = np.frombuffer(pa.decompress(body, n_bytes, "zstd", asbytes=True), np.uint8)
    arrays = []
    for dtype, shape, n_planes in layout:
        arrays.append(array := np.zeros(shape, dtype))
        byte_view = array.reshape(-1).view(np.uint8)
        for plane in range(n_planes):
            byte_view[plane :: array.itemsize], planes = (
                planes[: array.size],
                planes[array.size :],
            )
    return arrays


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    """Serialize messages to an Arrow table matching ``MESSAGE_SCHEMA``."""
    rows = [
        (*header, arrays[0].shape[-1], pack(arrays)) for *header, arrays in messages
    ]
    return (
        pa.table(list(map(list, zip(*rows))), schema=_ARROW_SCHEMA)
        if rows
        else _ARROW_SCHEMA.empty_table()
    )


def iter_messages(rows: pa.Table | pa.RecordBatch) -> Iterator[Message]:
    """Deserialize messages from rows matching ``MESSAGE_SCHEMA``."""
    headers = zip(*(rows[name].to_pylist() for name in ("address", "sender", "kind")))
    return (
        Message(*header, unpack(data.as_py()))
        for header, data in zip(headers, rows["data"])
    )


def scatter_order(addresses: np.ndarray) -> np.ndarray:
    """Return the order in which :func:`scatter` sends items, which is also the order of their responses."""
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


def scatter(
    addresses: np.ndarray, sender: int, kind: str, *arrays: np.ndarray
) -> Iterator[Message]:
    """Partition the items along the arrays' last axis into one message per address."""
    order = scatter_order(addresses)
    starts, sizes = runs(addresses[order])
    return split_into_messages(
        (addresses[order[starts]], sizes),
        sender,
        kind,
        *(array.take(order, axis=-1) for array in arrays),
    )


def split_into_messages(
    splits: Sequence[np.ndarray], sender: int, kind: str, *arrays: np.ndarray
) -> Iterator[Message]:
    """Yield consecutive slices of the arrays as messages. ``splits`` holds the slices' ``(addresses, sizes)``."""
    addresses, sizes = splits
    for address, (start, end) in zip(
        addresses.tolist(), pairwise(lengths_to_offsets(sizes).tolist())
    ):
        yield Message(
            address, sender, kind, [array[..., start:end] for array in arrays]
        )


class Inbox:
    """The messages for one ``address``, sorted by sender."""

    def __init__(self, rows: pa.Table):
        self.address = rows["address"][0].as_py()
        self._rows = rows.sort_by("sender")

    def _of(self, kind: str) -> pa.Table:
        return self._rows.filter(pc.equal(self._rows["kind"], kind))

    def each(self, kind: str) -> list[Sequence[np.ndarray]]:
        """Return the arrays of each message of the given kind."""
        return [message.arrays for message in iter_messages(self._of(kind))]

    def joined(self, kind: str) -> list[np.ndarray]:
        """Concatenate the arrays of all messages of the given kind. Return an empty list if there are none."""
        return [np.concatenate(parts, axis=-1) for parts in zip(*self.each(kind))]

    def shares(self, kind: str) -> np.ndarray:
        """Return the senders and sizes of the messages of a kind, for replying with :func:`split_into_messages`."""
        return np.stack(
            [
                column.to_numpy()
                for column in self._of(kind).select(["sender", "size"]).columns
            ]
        )


def forward(
    messages: DataFrame, func: Callable[[Message], Iterable[Message]]
) -> DataFrame:
    """Flat-map ``func`` over the messages without a shuffle."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message in (
            message for batch in batches for message in iter_messages(batch)
        ):
            yield from messages_to_table(func(message)).to_batches()

    return messages.mapInArrow(map_batches, MESSAGE_SCHEMA)


def gather(
    func: Callable[[Inbox], pa.Table],
    schema: str,
    n_addresses: int,
    messages: DataFrame,
    extra: DataFrame | None = None,
) -> DataFrame:
    """Shuffle messages by address and apply ``func`` to each inbox.

    ``extra`` messages are shuffled separately, so that two steps of a query can reuse the shuffle of ``messages``.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    target_tasks = cores * math.ceil(n_addresses / (cores * ADDRESSES_PER_TASK))
    n_tasks = max(
        1, min(n_addresses, target_tasks, get_shuffle_partitions(messages.sparkSession))
    )
    grouped = messages.repartitionById(n_tasks, "address").groupBy("address")
    if extra is None:
        return grouped.applyInArrow(lambda rows: func(Inbox(rows)), schema)
    cogrouped = grouped.cogroup(
        extra.repartitionById(n_tasks, "address").groupBy("address")
    )
    return cogrouped.applyInArrow(
        lambda a, b: func(
            Inbox(pa.concat_tables([a.cast(_ARROW_SCHEMA), b.cast(_ARROW_SCHEMA)]))
        ),
        schema,
    )


def exchange_messages(
    func: Callable[[Inbox], Iterable[Message]],
    n_addresses: int,
    messages: DataFrame,
    extra: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`gather`, but ``func`` returns new messages."""
    return gather(
        lambda inbox: messages_to_table(func(inbox)),
        MESSAGE_SCHEMA,
        n_addresses,
        messages,
        extra,
    )


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(messages["kind"].isin(*kinds))
