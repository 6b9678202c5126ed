"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

Each node splits its fingerprints by their distance to one of them, the vantage point. By the
triangle inequality, the difference between two fingerprints' distances to the vantage point is a
lower bound on their distance, so a query can prune any subtree whose bound exceeds the radius.

Unrelated fingerprints are roughly equidistant, so this bound alone prunes little: the cost would
grow as n^1.6. Because Hamming distance is a sum over bits, it can be tightened in two ways:

- Each node measures distance on a single byte. Bounds from different bytes add up, so a query that
  has crossed one split boundary has less of its radius left for the next.
- A pair within the radius is within half the radius on at least one 32-bit half. Each half has its
  own tree, which is searched with that smaller radius.

The top levels of each tree are fitted on a sample, and their leaves define the shards. Each
fingerprint is indexed in one shard (as a "resident") and replicated as a query (a "visitor") to
other shards that its Hamming ball overlaps. Each task builds the rest of the tree over a shard's
residents and queries it. The sample only affects shard balance: results are exact for any sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.components import local_stars

_HALVES = (0, 1)
_MAX_LEAF_SIZE = 256
_QUERY_CHUNK_SIZE = 512
_PAIR_CHUNK_SIZE = 1 << 20
_BATCHES_PER_CHUNK = 32
_SAMPLES_PER_SHARD = 64
_VANTAGE_TRIALS = 8
_VANTAGE_PROBES = 128
_ROUTED_SCHEMA = (
    "half int, shard int, task int, fingerprint long, is_resident boolean, gaps long"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Shard and task sizing for the near-pair search.

    Each shard indexes about ``shard_size`` residents, and each task handles about
    ``visitor_ratio`` visitors per resident. The top of each tree is fitted on a sample of 64
    fingerprints per shard, capped at ``max_sample`` in total.
    """

    shard_size: int = 1 << 16
    max_sample: int = 1 << 20
    visitor_ratio: float = 4


class _HammingBall(NamedTuple):
    """Search region for one half's tree. Every pair within ``radius`` is in at least one ball."""

    half: int
    radius: int

    @property
    def half_radius(self) -> int:
        return (self.radius - self.half) // 2

    def holds(self, diff_masks: np.ndarray) -> np.ndarray:
        bits = diff_masks.view(np.uint64)
        half_distance = np.bitwise_count((bits >> 32 * self.half).astype(np.uint32))
        return (half_distance <= self.half_radius) & (
            np.bitwise_count(bits) <= self.radius
        )


class _Points(NamedTuple):
    """A columnar batch of the fingerprints routed to a node.

    Each byte of ``gaps`` is a unary-encoded lower bound on the distance, within that byte, from the
    fingerprint to every resident. The maximum of two bounds is then a bitwise OR, and the sum over
    bytes is a popcount.
    """

    fingerprint: np.ndarray
    is_resident: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at_root(cls, fingerprints: np.ndarray) -> "_Points":
        return cls(
            fingerprints, np.ones(len(fingerprints), bool), np.zeros_like(fingerprints)
        )

    @property
    def residents(self) -> np.ndarray:
        return self.fingerprint[self.is_resident]

    def where(self, mask: np.ndarray) -> "_Points":
        indices = np.flatnonzero(mask)
        return _Points(*(column[indices] for column in self))


class _Node(NamedTuple):
    """A split whose inner child holds points within ``bound`` bits of ``vantage`` on ``byte``."""

    vantage: int
    byte: int
    bound: int

    def sides(self, points: _Points, ball: _HammingBall) -> Iterator[_Points]:
        """Yield the points routed to the inner child, then those routed to the outer child.

        A pair is separated at no more than one node, so only inner residents need to be replicated
        to the other child as visitors.
        """
        shift = 8 * self.byte
        distance = np.bitwise_count((points.fingerprint ^ self.vantage) >> shift & 0xFF)
        excess = distance.astype(np.int64) - self.bound
        for gap, may_visit in ((excess, ~points.is_resident), (1 - excess, True)):
            gaps = points.gaps | ((1 << np.maximum(gap, 0)) - 1) << shift
            is_resident = points.is_resident & (gap <= 0)
            child = _Points(points.fingerprint, is_resident, gaps)
            yield child.where(is_resident | (may_visit & ball.holds(gaps)))


def _find_best_split(residents: np.ndarray, ball: _HammingBall) -> _Node:
    """Return the lowest-cost split over a few candidate vantage points and all bytes and bounds.

    Two or more distinct fingerprints are always split, since an empty child would save no work.
    """
    probes = residents[:: max(1, len(residents) // _VANTAGE_PROBES)]
    candidates = probes[:: max(1, len(probes) // _VANTAGE_TRIALS)]
    distances = np.bitwise_count(
        (probes[:, None] ^ candidates).astype("<i8").view(np.uint8)
    )
    counts = np.bincount(
        (distances + 9 * np.arange(distances.shape[1])).ravel(),
        minlength=9 * distances.shape[1],
    )
    # Per candidate and byte, the fraction of probes at a distance of less than 0, 1, ..., 9 bits.
    cdf = np.zeros((len(candidates), 8, 10))
    cdf[:, :, 1:] = counts.reshape(-1, 8, 9).cumsum(axis=2) / len(probes)

    byte, bound = np.ogrid[:8, :8]
    search_radius = np.where(
        byte // 4 == ball.half, max(ball.half_radius, 0), ball.radius
    )
    p_inner = cdf[:, byte, bound + 1]
    p_query_inner = cdf[:, byte, np.minimum(bound + 1 + search_radius, 9)]
    p_query_outer = 1 - cdf[:, byte, np.maximum(bound + 1 - search_radius, 0)]
    # The cost model counts one query with its full radius remaining and one with none.
    cost = p_inner * (p_query_inner + p_inner) + (1 - p_inner) * (
        p_query_outer + 1 - p_inner
    )
    best_idx, *split = np.unravel_index(cost.argmin(), cost.shape)
    return _Node(int(candidates[best_idx]), *map(int, split))


def _find_leaf_pairs(points: _Points, ball: _HammingBall) -> Iterator[np.ndarray]:
    """Compare a leaf's queries with its residents. Only half 0 emits a pair found in both balls."""
    residents = points.residents
    queries = points.where(ball.holds(points.gaps))
    for start in range(0, len(queries.fingerprint), _QUERY_CHUNK_SIZE):
        chunk, is_resident, _ = (
            column[start : start + _QUERY_CHUNK_SIZE] for column in queries
        )
        within_radius = (
            np.bitwise_count((residents[:, None] ^ chunk).view(np.uint64))
            <= ball.radius
        )
        resident_idx, query_idx = np.divmod(np.flatnonzero(within_radius), len(chunk))
        left = chunk[query_idx]
        right = residents[resident_idx]
        should_emit = ball.holds(left ^ right) & (
            ~is_resident[query_idx] | (left > right)
        )
        if ball.half:
            should_emit &= ~ball._replace(half=0).holds(left ^ right)
        yield np.stack([np.maximum(left, right), np.minimum(left, right)])[
            :, should_emit
        ]


def _search_tree(points: _Points, ball: _HammingBall) -> Iterator[np.ndarray]:
    """Build and query a tree over distinct residents in one traversal; yield (high, low) pairs."""
    stack = [points]
    while stack:
        points = stack.pop()
        if len(residents := points.residents) > _MAX_LEAF_SIZE:
            stack += _find_best_split(residents, ball).sides(points, ball)
        else:
            yield from _find_leaf_pairs(points, ball)


class _ShardTree:
    """The top levels of one half's tree. Node IDs follow creation order, and leaves are shards."""

    def __init__(
        self,
        sample: np.ndarray,
        ball: _HammingBall,
        samples_per_shard: float,
        visitors_per_task: float,
    ):
        self._ball = ball
        self._nodes: dict[int, tuple[_Node, int]] = {}
        # Task count per shard. To limit skew, a hot shard's visitors are split across tasks.
        self._tasks: dict[int, int] = {}
        stack = [(0, _Points.at_root(sample))]
        while stack:
            node_id, points = stack.pop()
            if len(residents := points.residents) > max(1, 1.5 * samples_per_shard):
                node = _find_best_split(residents, ball)
                inner_id = 2 * len(self._nodes) + 1
                self._nodes[node_id] = node, inner_id
                stack += enumerate(node.sides(points, ball), inner_id)
            else:
                num_visitors = len(points.fingerprint) - len(residents)
                self._tasks[node_id] = max(
                    1, math.ceil(num_visitors / max(1, visitors_per_task))
                )

    def _descend(self, fingerprints: np.ndarray) -> Iterator[tuple[int, _Points]]:
        """Yield ``(shard, points)`` for each shard that receives any of the fingerprints."""
        stack = [(0, _Points.at_root(fingerprints))]
        while stack:
            node_id, points = stack.pop()
            if not len(points.fingerprint):
                continue
            if node_id in self._nodes:
                node, inner_id = self._nodes[node_id]
                stack += enumerate(node.sides(points, self._ball), inner_id)
            else:
                yield node_id, points

    def route(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Replicate residents to every task of their shard, and hash each visitor to one task."""
        for shard, points in self._descend(fingerprints):
            assigned_task = points.fingerprint % 1_000_003 % self._tasks[shard]
            for task in range(self._tasks[shard]):
                task_points = points.where(points.is_resident | (assigned_task == task))
                routing_keys = {"half": self._ball.half, "shard": shard, "task": task}
                columns = {
                    key: np.full(len(task_points.gaps), value, np.int32)
                    for key, value in routing_keys.items()
                }
                yield pa.record_batch(columns | task_points._asdict())


def _find_shard_pairs(rows: pa.Table, radius: int) -> Iterator[np.ndarray]:
    """Yield one task's (high, low) pairs. Only a shard's first task emits resident-resident pairs.

    A task processes the same shard ID from both trees, so that their edges are reduced together.
    """
    points = _Points(*(rows[name].to_numpy() for name in _Points._fields))
    if rows["task"][0].as_py() > 0:
        # Setting every bit of gaps keeps a resident indexed but excludes it from the queries.
        points = points._replace(gaps=np.where(points.is_resident, -1, points.gaps))
    for half in _HALVES:
        yield from _search_tree(
            points.where(rows["half"].to_numpy() == half), _HammingBall(half, radius)
        )


def _links(radius: int, spanning: bool, rows: pa.Table) -> pa.Table:
    reduce_edges = local_stars if spanning else np.asarray
    edge_chunks = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for pairs in _find_shard_pairs(rows, radius):
        edge_chunks.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered > _PAIR_CHUNK_SIZE:
            edge_chunks = [reduce_edges(np.hstack(edge_chunks))]
            num_buffered = 0
    high, low = reduce_edges(np.hstack(edge_chunks))
    return pa.table({"high": high, "low": low})


def assign_overlapping_shards(
    fingerprints: DataFrame, radius: int, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Replicate each distinct ``fingerprint`` to every ``half, shard, task`` that needs it."""
    if not 0 <= radius < 64:
        raise ValueError(f"The radius must be from 0 to 63 bits, not {radius}")
    points_df = fingerprints.select("fingerprint")
    total = max(1, points_df.count())
    sample_fraction = min(
        1, _SAMPLES_PER_SHARD / sharding.shard_size, sharding.max_sample / total
    )
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) < sample_fraction * (
        1 << 40
    )
    sample = np.unique(points_df.where(is_sampled).toArrow()["fingerprint"].to_numpy())
    samples_per_shard = sample_fraction * sharding.shard_size
    visitors_per_task = samples_per_shard * sharding.visitor_ratio
    trees = [
        _ShardTree(
            sample, _HammingBall(half, radius), samples_per_shard, visitors_per_task
        )
        for half in _HALVES
    ]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            chunk_fingerprints = pa.Table.from_batches(chunk)["fingerprint"].to_numpy()
            for tree in trees:
                yield from tree.route(chunk_fingerprints)

    return points_df.mapInArrow(route_batches, _ROUTED_SCHEMA)


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int,
    sharding: ShardingConfig = ShardingConfig(),
    spanning: bool = False,
) -> DataFrame:
    """Return all fingerprint pairs within Hamming distance ``radius``, as ``high, low``.

    The ``fingerprint`` column must hold distinct longs. With ``spanning``, each task returns only
    enough edges to preserve its connected components, so the output for a large cluster of near
    duplicates is linear in the cluster size.
    """
    find_edges = partial(_links, radius, spanning)
    return (
        assign_overlapping_shards(fingerprints, radius, sharding)
        .groupBy("shard", "task")
        .applyInArrow(lambda rows: find_edges(rows), "high long, low long")
    )
