"""Best-fit-decreasing bin packing on a histogram of item sizes.

Best fit puts equal-sized items into the same bin until it is full, so they can be placed in bulk. The running time
then depends on the number of distinct sizes and bins, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

# Maps each item size to its count in the bin.
Bin = Counter[int]


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Bin]:
    """Pack items, largest first, into the fullest bin that fits (oldest on ties). Oversized items get their own bin."""
    bins: list[Bin] = []
    free_space_tree = None
    for size, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit, free_space_tree = _pop_ceiling(free_space_tree, (size, 0))
            free_space, index = best_fit or (capacity, len(bins))
            if not best_fit:
                bins.append(Counter())
            n_placed = min(count, max(1, free_space // size))
            bins[index][size] = n_placed
            free_space_tree = _insert(
                free_space_tree, (free_space - n_placed * size, index)
            )
            count -= n_placed
    return bins


def pack_into_bins(histogram: Mapping[int, int], n_bins: int) -> list[Bin]:
    """Pack ``n_bins`` bins evenly, binary searching for the minimum best-fit capacity (relative tolerance ~1e-6)."""
    high = _mean_bin_load(histogram, n_bins)
    low, step = high - 1, max(1, high >> 20)
    tolerance = step
    while len(bins := best_fit_decreasing(histogram, high)) > n_bins:
        low, high, step = high, high + step, step * 2
    while high - low > tolerance:
        mid = (low + high) // 2
        if len(candidate_bins := best_fit_decreasing(histogram, mid)) > n_bins:
            low = mid
        else:
            bins, high = candidate_bins, mid
    return _rebalance_bins(bins + [Counter() for _ in range(n_bins - len(bins))])


def load(items: Mapping[int, int]) -> int:
    return sum(size * count for size, count in items.items())


def _mean_bin_load(histogram: Mapping[int, int], n_bins: int) -> int:
    """Return the mean load of the remaining bins after assigning each item above the mean to its own bin."""
    total = load(histogram)
    for size, count in sorted(histogram.items(), reverse=True):
        if size * n_bins <= total or count >= n_bins:
            break
        total = total - size * count
        n_bins = n_bins - count
    return max(1, -(-total // n_bins))


def _rebalance_bins(bins: list[Bin]) -> list[Bin]:
    """Move the smallest items to the least-loaded bin while that reduces skew, as best fit underfills its last bins."""
    loads = [load(items) for items in bins]
    load_tree = None
    for index, bin_load in enumerate(loads):
        load_tree = _insert(load_tree, (bin_load, index))
    moved = True
    while moved:
        moved = False
        for source, items in enumerate(bins):
            for size in sorted(items):
                (min_load, target), remaining = _pop_ceiling(load_tree, (0, 0))
                if size >= (gap := loads[source] - min_load):
                    break
                n_moved = min(items[size], max(1, gap // (2 * size)))
                bins[target][size] += n_moved
                if n_remaining := items.pop(size) - n_moved:
                    items[size] = n_remaining
                _, remaining = _pop_ceiling(remaining, (loads[source], source))
                loads[source], loads[target] = (
                    loads[source] - n_moved * size,
                    min_load + n_moved * size,
                )
                load_tree = _insert(
                    _insert(remaining, (loads[source], source)), (loads[target], target)
                )
                moved = True
    return bins


class _Tree(NamedTuple):
    """An immutable AVL tree of bins keyed by (free space or load, index). ``None`` represents the empty tree."""

    left: "_Tree | None"
    key: tuple[int, int]
    right: "_Tree | None"
    height: int


def _height(tree: _Tree | None) -> int:
    return tree.height if tree else 0


def _make_node(left: _Tree | None, key: tuple[int, int], right: _Tree | None) -> _Tree:
    return _Tree(left, key, right, max(_height(left), _height(right)) + 1)


def _make_balanced_node(
    left: _Tree | None, key: tuple[int, int], right: _Tree | None
) -> _Tree:
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _insert(tree: _Tree | None, key: tuple[int, int]) -> _Tree:
    if not tree:
        return _make_node(None, key, None)
    if key < tree.key:
        return _make_balanced_node(_insert(tree.left, key), tree.key, tree.right)
    return _make_balanced_node(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(
    tree: _Tree | None, min_key: tuple[int, int]
) -> tuple[tuple[int, int] | None, _Tree | None]:
    """Return the smallest key >= ``min_key``, if any, and the tree with that key removed."""
    if not tree:
        return None, None
    if tree.key < min_key:
        found, right = _pop_ceiling(tree.right, min_key)
        return (
            (found, _make_balanced_node(tree.left, tree.key, right))
            if found
            else (None, tree)
        )
    found, left = _pop_ceiling(tree.left, min_key)
    if found:
        return found, _make_balanced_node(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, min_key)
    return tree.key, (
        _make_balanced_node(tree.left, successor, right) if successor else tree.left
    )
