"""A hierarchical index of bit patterns in Gray code order, for Hamming distance search.

Based on Tang, Yu, Aref, Malluhi and Ouzzani, "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce" (2015). Neighbours in Gray order share most leading bits.
Each node stores the bits common to all its leaves that its parent does not cover, so a search
compares each bit once per path and prunes a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
_PROBE_BATCH_SIZE = 256


class GrayIndex:
    """An index of one or more 64-bit patterns. Any input order works, but Gray order prunes best.

    Args:
        patterns: Unsigned bit patterns.
        masks: The bits to compare in each pattern. Defaults to all bits.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = ~np.zeros_like(patterns) if masks is None else masks
        self._levels = []
        while (num_nodes := len(patterns)) > 1:
            patterns, masks = (
                np.pad(bits, (0, -num_nodes % _FAN_OUT), "edge").reshape(-1, _FAN_OUT)
                for bits in (patterns, masks)
            )
            shared_mask = np.bitwise_and.reduce(
                masks & ~(patterns ^ patterns[:, :1]), axis=1
            )
            self._levels.insert(0, (num_nodes, patterns, masks & ~shared_mask[:, None]))
            patterns, masks = patterns[:, 0], shared_mask
        self._levels.insert(0, (1, patterns[:, None], masks[:, None]))

    def within(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe and pattern indices within Hamming distance ``radius``."""
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            node = np.zeros_like(probe)
            distance = np.zeros(len(probe), np.uint8)
            for num_nodes, patterns, masks in self._levels:
                diff_bits = (probes[probe, None] ^ patterns.take(node, 0)) & masks.take(
                    node, 0
                )
                accumulated = distance[:, None] + np.bitwise_count(diff_bits)
                path, child = np.nonzero(accumulated <= radius)
                node = node[path] * _FAN_OUT + child
                valid = node < num_nodes
                probe = probe[path][valid]
                node = node[valid]
                distance = accumulated[path, child][valid]
            yield probe, node
