"""A hierarchical index over the 64-bit fingerprints of one task, for Hamming self-joins.

Adjacent fingerprints in Gray order differ in few bits, so a contiguous range shares many bits.
Each node covers a range and stores its shared bits as a mask and a pattern. The Hamming distance
between two nodes' patterns is a lower bound for all pairs of their fingerprints. See Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

import numpy as np

# Bounds the search's memory use, regardless of how densely the fingerprints cluster.
PAIRS_AT_ONCE = 1 << 15
_MIXED = -1


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected binary Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A binary tree over fingerprints in Gray order; level 0 holds the fingerprints themselves.

    Fingerprints can match only if they agree on all `anchor` bits, so those bits are sorted first.
    """

    def __init__(self, fingerprints: np.ndarray, anchor: int = 0):
        self.anchor = np.uint64(anchor)
        ranks = gray_rank(fingerprints & ~self.anchor), gray_rank(
            fingerprints & self.anchor
        )
        self.fingerprints = fingerprints[np.lexsort(ranks)]
        self.patterns = [self.fingerprints]
        self.masks = [np.full(len(fingerprints), ~np.uint64(0))]
        while len(self.patterns[-1]) > 1:
            left, right = _split_children(self.patterns[-1])
            shared_mask = np.bitwise_and(*_split_children(self.masks[-1])) & ~(
                left ^ right
            )
            self.masks.append(shared_mask)
            self.patterns.append(left & shared_mask)

    def components(self, max_distance: int) -> np.ndarray:
        """Label each of `fingerprints` with the first fingerprint in its connected component.

        Edges connect fingerprints within a Hamming distance of `max_distance`. Node pairs are
        traversed top-down and pruned once their lower bound exceeds that distance or all their
        fingerprints are already connected, which avoids all-pairs comparison of near-duplicates.
        """
        roots = np.arange(len(self.fingerprints))
        node_roots = self._node_roots(roots)
        top_node = np.zeros(1, np.int64)
        stack = (
            [(len(self.masks) - 1, top_node, top_node, np.zeros(1, np.uint8))]
            if len(roots) > 1
            else []
        )
        while stack:
            level, left, right, distances = stack.pop()
            level_roots = node_roots[level]
            unresolved = (level_roots[left] == _MIXED) | (
                level_roots[left] != level_roots[right]
            )
            pairs = self._descend(
                level,
                left[unresolved],
                right[unresolved],
                distances[unresolved],
                max_distance,
            )
            if level > 1:
                for start in reversed(range(0, len(pairs[0]), PAIRS_AT_ONCE)):
                    stack.append(
                        (level - 1, *(a[start : start + PAIRS_AT_ONCE] for a in pairs))
                    )
            elif _union_components(roots, *pairs[:2]):
                node_roots = self._node_roots(roots)
        return self.fingerprints[roots]

    def _descend(
        self,
        level: int,
        left: np.ndarray,
        right: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the child pairs whose updated distance lower bound is within `max_distance`."""
        compared_bits = np.repeat(self.masks[level][left] & self.masks[level][right], 4)
        masks = self.masks[level - 1]
        patterns = self.patterns[level - 1]
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (left <= right) & (right < len(masks))
        left, right = left[is_valid], right[is_valid]
        new_diff_bits = (
            (patterns[left] ^ patterns[right])
            & masks[left]
            & masks[right]
            & ~compared_bits[is_valid]
        )
        distances = np.repeat(distances, 4)[is_valid] + np.bitwise_count(new_diff_bits)
        is_candidate = (distances <= max_distance) & (new_diff_bits & self.anchor == 0)
        return left[is_candidate], right[is_candidate], distances[is_candidate]

    def _node_roots(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return each node's component root by level, or `_MIXED` if it spans components."""
        levels = [roots]
        for _ in self.masks[1:]:
            left, right = _split_children(levels[-1])
            levels.append(np.where(left == right, left, _MIXED))
        return levels


def _split_children(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a level into left and right children. An unpaired last node is used as both."""
    padded = np.append(nodes, nodes[-1:]) if len(nodes) % 2 else nodes
    return padded[0::2], padded[1::2]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> bool:
    """Union the components of each pair in place and return whether any were merged."""
    merged = False
    while (disjoint := roots[left] != roots[right]).any():
        merged = True
        left = left[disjoint]
        right = right[disjoint]
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
    return merged
