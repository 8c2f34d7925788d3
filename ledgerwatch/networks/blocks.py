"""Per-block computations for score propagation over a bipartite graph.

Blocks on opposite sides both store the edges between them, so messages need no node IDs: their
partial sums are ordered by destination node ID. A hub is split across many blocks, so hub sums are
sent to every block, even one with no nodes assigned.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwatch.session import register_pickle_by_value

# Per edge: ``origin`` is the source node index, ``share`` the normalised weight and ``outlet`` the
# index of the outgoing sum it adds to. ``borders`` holds each destination block's end offset in the
# outgoing sums, and ``inlets`` maps each incoming sum to a node index. ``hub_nodes`` and
# ``hub_outlets`` hold each hub's node index or first outgoing index, or -1 if not in this block.
ARRAY_DTYPES = {
    "base": "?",
    "origin": "<i4",
    "share": "<f8",
    "outlet": "<i4",
    "borders": "<i4",
    "inlets": "<i4",
    "hub_nodes": "<i4",
    "hub_outlets": "<i4",
}
BLOCK_SCHEMA = "block long, names array<string>, " + ", ".join(
    f"{name} binary" for name in ARRAY_DTYPES
)
MESSAGE_SCHEMA = "block long, sender long, sums binary, hub_sums binary"
SCORES_SCHEMA = "node string, even double, odd double"

register_pickle_by_value(__name__)


def _find_indices(values, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def pack_block(
    edges: pa.Table,
    num_blocks: int,
    src_hubs: Mapping[str, int],
    dst_hubs: Mapping[str, int],
) -> pa.Table:
    """Pack a block's edges into one ``BLOCK_SCHEMA`` row. Hubs map node ID to total edge weight."""
    node_ids = pc.unique(edges["node"]).sort()
    destinations = edges.group_by(
        ["other_block", "other"], use_threads=False
    ).aggregate([])
    destinations = destinations.sort_by(
        [("other_block", "ascending"), ("other", "ascending")]
    )
    dst_ids = destinations["other"].combine_chunks()
    src_indices = _find_indices(edges["node"], node_ids)
    weights = edges["weight"].to_numpy()
    hub_indices = _find_indices(pa.array(list(src_hubs), node_ids.type), node_ids)
    degrees = np.bincount(src_indices, weights)
    degrees[hub_indices[hub_indices >= 0]] = np.array(list(src_hubs.values()))[
        hub_indices >= 0
    ]
    arrays = {
        "base": np.bincount(src_indices, edges["base"].to_numpy()) > 0,
        "origin": src_indices,
        "share": weights / degrees[src_indices],
        "outlet": _find_indices(edges["other"], dst_ids),
        "borders": np.searchsorted(
            destinations["other_block"].to_numpy(), np.arange(num_blocks), "right"
        ),
        "inlets": np.unique(
            edges["other_block"].to_numpy() * len(node_ids) + src_indices
        )
        % len(node_ids),
        "hub_nodes": hub_indices,
        "hub_outlets": _find_indices(pa.array(list(dst_hubs), dst_ids.type), dst_ids),
    }
    packed = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in ARRAY_DTYPES.items()
    }
    node_id_list = pa.ListArray.from_arrays([0, len(node_ids)], node_ids)
    return pa.table({"block": edges["block"][:1], "names": node_id_list} | packed)


def _unpack_array(block: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(block[name][0].as_py(), ARRAY_DTYPES[name])


def _pairs(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, 2)


def _scores(block: pa.Table, messages: pa.Table | None, damping: float) -> np.ndarray:
    """Return the even-step and odd-step scores of a block's nodes as a two-row array."""
    is_seed = _unpack_array(block, "base")
    hub_indices = _unpack_array(block, "hub_nodes")
    if messages is None:
        # Scores at steps 0 and 1, before the other side has any score to propagate.
        return np.stack([is_seed, (1 - damping) * is_seed])
    messages, node_indices = messages.sort_by("sender"), _unpack_array(block, "inlets")
    received = np.stack(
        [np.bincount(node_indices, sums) for sums in _pairs(messages["sums"]).T]
    )
    hub_sums = (
        _pairs(messages["hub_sums"])
        .reshape(len(messages), len(hub_indices), 2)
        .sum(axis=0)
    )
    received[:, hub_indices[hub_indices >= 0]] = hub_sums[hub_indices >= 0].T
    return (1 - damping) * is_seed + damping * received


def compute_messages(
    block: pa.Table, messages: pa.Table | None, damping: float
) -> pa.Table:
    """Return one outgoing ``MESSAGE_SCHEMA`` row for each block on the other side."""
    if not block:
        return pa.table({})
    src_indices, weights, dst_indices = (
        _unpack_array(block, name) for name in ("origin", "share", "outlet")
    )
    scores = _scores(block, messages, damping)
    hub_indices = _unpack_array(block, "hub_outlets")
    *offsets, num_sums = _unpack_array(block, "borders")
    sums = np.stack(
        [
            np.bincount(dst_indices, weights * row[src_indices], num_sums)
            for row in scores
        ],
        axis=1,
    )
    sums_by_block = np.split(sums, offsets)
    return pa.table(
        {
            "block": range(len(sums_by_block)),
            "sender": block["block"].to_pylist() * len(sums_by_block),
            "sums": [block_sums.tobytes() for block_sums in sums_by_block],
            "hub_sums": [
                np.where(hub_indices[:, None] >= 0, sums[hub_indices], 0).tobytes()
            ]
            * len(sums_by_block),
        }
    )


def compute_node_scores(
    block: pa.Table, messages: pa.Table, damping: float
) -> pa.Table:
    """Return one ``SCORES_SCHEMA`` row for each node in the block."""
    if not block:
        return pa.table({})
    even_scores, odd_scores = _scores(block, messages, damping)
    return pa.table(
        {"node": block["names"][0].values, "even": even_scores, "odd": odd_scores}
    )
