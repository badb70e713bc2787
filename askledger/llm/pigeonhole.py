"""Hamming-distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

Partition the bits and give each partition a threshold of at least -1, such that
sum(threshold + 1) = max_distance + 1. Two fingerprints within the maximum distance then differ by no
more than the threshold in at least one partition. Any such allocation finds every pair, so each
fingerprint uses the one with the fewest expected candidates. See Qin et al., "GPH: Similarity Search
in Hamming Space", ICDE 2018.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askledger.llm import batches
from askledger.llm.staging import stage
from askledger.operators.joins import lookup

BUCKET_LIMIT = 256
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20

_BLOCK_BITS = 11
_PROBES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions, split into blocks small enough to keep a histogram for each."""

    blocks: list[np.ndarray]
    histograms: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        return np.concatenate(self.blocks).tolist()

    def candidates(self, bits: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate candidate counts within radius 0, 1, ... in this partition, per row of `bits`.

        The estimate assumes that the blocks are independent.
        """
        expected = np.zeros((len(bits), max_distance + 1))
        expected[:, 0] = total = self.histograms[0].sum()
        for block, histogram in zip(self.blocks, self.histograms):
            values = _block_values(bits, block)
            all_values = np.arange(len(histogram))[:, None]
            previous = expected
            expected = np.zeros_like(expected)
            for distance in range(max_distance + 1):
                counts = histogram[
                    all_values ^ _flips(range(len(block)), distance)
                ].sum(axis=1)
                expected[:, distance:] += (
                    previous[:, : max_distance + 1 - distance]
                    * counts[values, None]
                    / total
                )
        return expected.cumsum(axis=1)


def find_hamming_pairs(
    nodes: DataFrame,
    max_distance: int,
    bucket_limit: int = BUCKET_LIMIT,
    probe_cost: float = PROBE_COST,
) -> DataFrame:
    """Return pairs (`a`, `b`) of the distinct fingerprints in `node` within `max_distance` bits.

    A pair appears once per bit partition that finds it. Buckets with more than `bucket_limit`
    fingerprints are salted, and their probes are replicated to every salt. Candidates are
    verified inside the join, so it emits only matching pairs.
    """
    nodes = nodes.select("node")
    partitions = plan_bit_partitions(nodes, max_distance)
    if not partitions:
        return nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))

    keys = F.array(
        *(
            F.col("node").bitwiseAND(int(_mask(bits)))
            for bits in _indexed_bit_positions(partitions)
        )
    )
    entries = nodes.select(
        F.col("node").alias("b"), F.posexplode(keys).alias("part", "key")
    )
    probes = nodes.mapInArrow(
        lambda batch_iter: _generate_probes(
            batch_iter, partitions, max_distance, probe_cost
        ),
        "a long, part int, key long",
    )

    bucket_cols = ["part", "key"]
    salt_counts = entries.groupBy(bucket_cols).agg(
        F.ceil(F.count("*") / bucket_limit).alias("salts")
    )
    skewed_buckets = stage(salt_counts.filter(F.col("salts") > 1))
    n_salts = F.coalesce("salts", F.lit(1))
    entries = lookup(entries, skewed_buckets, bucket_cols).withColumn(
        "salt", F.pmod(F.xxhash64("b"), n_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    probes = lookup(probes, skewed_buckets, bucket_cols).withColumn("salt", all_salts)

    within_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    candidates = probes.drop("salts").join(
        entries.drop("salts"), [*bucket_cols, "salt"]
    )
    return candidates.filter((F.col("a") < F.col("b")) & within_distance).select(
        "a", "b"
    )


def plan_bit_partitions(nodes: DataFrame, max_distance: int) -> list[BitPartition]:
    """Build bit partitions and their histograms from all fingerprints; return [] for empty input."""
    agreement = _sum_bit_statistic(nodes, _bit_agreement_matrix, 64 * 64).reshape(
        64, 64
    )
    n_fingerprints = int(agreement[0, 0])
    if not n_fingerprints:
        return []
    groups = group_correlated_bits(
        agreement / n_fingerprints,
        _choose_bit_partition_count(n_fingerprints, max_distance),
    )
    layout = [
        np.array_split(group, math.ceil(len(group) / _BLOCK_BITS)) for group in groups
    ]
    blocks = [block for partition in layout for block in partition]

    def count_block_values(bits: np.ndarray) -> np.ndarray:
        values = (_block_values(bits, block) for block in blocks)
        return np.stack(
            [np.bincount(value, minlength=1 << _BLOCK_BITS) for value in values]
        )

    counts = _sum_bit_statistic(nodes, count_block_values, len(blocks) << _BLOCK_BITS)
    histograms = iter(counts.reshape(len(blocks), -1))
    return [
        BitPartition(partition, [next(histograms) for _ in partition])
        for partition in layout
    ]


def group_correlated_bits(correlation: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Build `n_groups` groups of similar size by greedily adding the most correlated bit."""
    strength = np.abs(correlation) * (1 - np.eye(64))
    unassigned, groups = list(range(64)), []
    for size in map(len, np.array_split(unassigned, n_groups)):
        group = [
            unassigned.pop(
                strength[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(strength[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-cost thresholds for each fingerprint by dynamic programming.

    costs[partition, fingerprint, t] is the cost of threshold t, from 0 to the maximum distance. A
    threshold of -1 skips the partition at no cost. Returns thresholds[partition, fingerprint] and
    the total cost per fingerprint.
    """
    n_partitions, n_rows, budget = costs.shape
    costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_costs = np.full((n_rows, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for partition in range(n_partitions):
        for allocated in range(budget, -1, -1):
            options = min_costs[:, allocated::-1] + costs[partition, :, : allocated + 1]
            choices[partition, :, allocated] = options.argmin(axis=1)
            min_costs[:, allocated] = options.min(axis=1)

    allocations = np.zeros((n_partitions, n_rows), np.int64)
    remaining = np.full(n_rows, budget)
    for partition in reversed(range(n_partitions)):
        allocations[partition] = choices[partition, np.arange(n_rows), remaining]
        remaining -= allocations[partition]
    return allocations - 1, min_costs[:, budget]


def _choose_bit_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Pick the lowest-cost count. Larger inputs favour fewer, wider, more selective partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = 64 // n_partitions
        threshold_costs = _hamming_ball_sizes(width, max_distance) * (
            PROBE_COST + n_fingerprints / 2**width
        )
        return allocate_thresholds(np.tile(threshold_costs, (n_partitions, 1, 1)))[1][0]

    return min(range(1, max_distance + 2), key=estimate_cost)


def _generate_probes(
    batch_iter: Iterator[pa.RecordBatch],
    partitions: list[BitPartition],
    max_distance: int,
    probe_cost: float,
) -> Iterator[pa.RecordBatch]:
    """Yield every key within the allocated threshold for each fingerprint and bit partition.

    A fingerprint with very many near-duplicates hits large buckets in every partition. It instead
    probes each full 64-bit key within `max_distance`, which bounds its cost regardless of skew.
    """
    shuffle_costs = [
        probe_cost * _hamming_ball_sizes(len(partition.bits), max_distance)
        for partition in partitions
    ]
    for batch in batch_iter:
        fingerprints = batch["node"].to_numpy()
        bits = batches.unpack_bits(fingerprints)
        costs = [
            partition.candidates(bits, max_distance) + cost
            for partition, cost in zip(partitions, shuffle_costs)
        ]
        thresholds, total_costs = allocate_thresholds(np.stack(costs))
        use_full_key = (
            total_costs > probe_cost * _hamming_ball_sizes(64, max_distance)[-1]
        )
        thresholds = [
            *np.where(use_full_key, -1, thresholds),
            np.where(use_full_key, max_distance, -1),
        ]
        for partition_id, (positions, threshold) in enumerate(
            zip(_indexed_bit_positions(partitions), thresholds)
        ):
            for distance in range(threshold.max(initial=-1) + 1):
                yield from _probe_keys_at_distance(
                    fingerprints[threshold >= distance],
                    partition_id,
                    positions,
                    distance,
                )


def _probe_keys_at_distance(
    fingerprints: np.ndarray, partition_id: int, positions: list[int], distance: int
) -> Iterator[pa.RecordBatch]:
    flip_masks = _flips(positions, distance)
    for chunk in np.array_split(
        fingerprints, len(fingerprints) * len(flip_masks) // _PROBES_PER_BATCH + 1
    ):
        keys = ((chunk & _mask(positions))[:, None] ^ flip_masks).ravel()
        partition_ids = np.full(len(keys), partition_id, np.int32)
        yield pa.record_batch(
            {"a": chunk.repeat(len(flip_masks)), "part": partition_ids, "key": keys}
        )


def _indexed_bit_positions(partitions: list[BitPartition]) -> list[list[int]]:
    """Return the bit positions of each index key: one per partition, plus the full fingerprint."""
    return [*(partition.bits for partition in partitions), list(range(64))]


def _sum_bit_statistic(
    nodes: DataFrame, statistic: Callable[[np.ndarray], np.ndarray], n_cells: int
) -> np.ndarray:
    """Sum a statistic of fixed size `n_cells` over the bits of all fingerprints."""

    def sum_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_cells, np.int64)
        for batch in batch_iter:
            sums += statistic(batches.unpack_bits(batch["node"].to_numpy())).ravel()
        nonzero_cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": nonzero_cells, "n": sums[nonzero_cells]})

    partial_sums = nodes.mapInArrow(sum_batches, "cell long, n long")
    totals = partial_sums.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(n_cells, np.int64)
    sums[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return sums


def _bit_agreement_matrix(bits: np.ndarray) -> np.ndarray:
    """Count agreements minus disagreements for each pair of bit positions."""
    signs = bits * 2.0 - 1
    return (signs.T @ signs).astype(np.int64)


def _block_values(bits: np.ndarray, block: np.ndarray) -> np.ndarray:
    return bits[:, block] @ (1 << np.arange(len(block)))


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, distance)) for distance in range(max_distance + 1)]
    )


def _flips(positions: Iterable[int], n_flips: int) -> np.ndarray:
    return np.array(
        [_mask(subset) for subset in combinations(positions, n_flips)], np.int64
    )


def _mask(positions: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << position for position in positions)).view(np.int64)
