"""Connected components for graphs of mostly small, dense clusters, such as duplicate groups."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.operators.components import connected_components
from landfall.session import materialize


def find_link_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the graph of links (``a``, ``b``).

    The smallest node of each component is omitted. Each task first contracts a bounded subset of
    the links locally, so the distributed algorithm needs few iterations.
    """
    links = materialize(links)
    n_links = links.count()
    coalesced = links.coalesce(max(1, math.ceil(n_links / links_per_task)))
    star_links = coalesced.mapInArrow(
        partial(_contract_local_links, most=links_per_task), "a long, b long"
    )
    return connected_components(star_links, n_links)


def _contract_local_links(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= most:
            yield _build_star_links(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _build_star_links(np.hstack(buffer))


def _build_star_links(links: np.ndarray) -> pa.RecordBatch:
    """Link every node directly to the smallest node in its connected component."""
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch([nodes, nodes[root]], ["a", "b"])
