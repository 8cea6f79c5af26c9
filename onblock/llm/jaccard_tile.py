"""Per-tile stage of the Jaccard join: filter candidate group pairs, then verify their members."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa

from onblock.llm.batches import Records


class _Group(NamedTuple):
    """A set size and its prefix runs, each with the shingle count from that run to the end."""

    size: int
    prefix: tuple[tuple[int, int], ...]


def _build_group(member: dict) -> _Group:
    prefix, remaining = [], member["shared"]
    for run, weight in zip(
        member["runs"][: member["prefix_length"]], member["weights"]
    ):
        prefix.append((run, remaining))
        remaining -= weight
    return _Group(member["size"], tuple(prefix))


def _build_bitsets(members: Records) -> list[int]:
    """Encode each member as a bitset of the shingles that occur more than once in the tile."""
    run_counts = Counter(run for member in members for run in member["runs"])
    offsets, next_offset, bitsets = {}, 0, []
    for member in members:
        bits = 0
        for run, weight in zip(member["runs"], member["weights"]):
            if run_counts[run] > 1:
                if run not in offsets:
                    offsets[run], next_offset = next_offset, next_offset + weight
                bits |= ((1 << weight) - 1) << offsets[run]
        bitsets.append(bits)
    return bitsets


def _candidate_group_pairs(
    probing: list[_Group], indexed: list[_Group], percent: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each candidate pair's group indices, first common run and minimum required overlap.

    Applies a positional filter: two sets share nothing before their first common run, so both need
    enough shingles remaining from that run on. This also prunes pairs whose sizes differ too much.
    """
    postings = defaultdict(list)
    for candidate_idx, group in enumerate(indexed):
        for run, remaining in group.prefix:
            postings[run].append((candidate_idx, remaining))
    for probe_idx, group in enumerate(probing):
        seen = set()
        for run, remaining in group.prefix:
            for candidate_idx, candidate_remaining in postings[run]:
                if candidate_idx not in seen:
                    seen.add(candidate_idx)
                    min_overlap = -(
                        -percent
                        * (group.size + indexed[candidate_idx].size)
                        // (100 + percent)
                    )
                    if min(remaining, candidate_remaining) >= min_overlap:
                        yield probe_idx, candidate_idx, run, min_overlap


def _expand_candidate_pairs(
    members: Records, percent: int
) -> Iterator[tuple[list, list, int, int]]:
    """Yield candidate group pairs with each side expanded to its members and their bitsets."""
    probing = defaultdict(list)
    indexed = defaultdict(list)
    for member, bits in zip(members, _build_bitsets(members)):
        group = _build_group(member)
        if member["probing"]:
            probing[group].append((member["component"], bits))
        if member["indexed"]:
            indexed[group].append((member["component"], bits))
    probing_members = list(probing.values())
    indexed_members = list(indexed.values())
    for probe_idx, candidate_idx, run, min_overlap in _candidate_group_pairs(
        list(probing), list(indexed), percent
    ):
        yield probing_members[probe_idx], indexed_members[
            candidate_idx
        ], run, min_overlap


def link_tile(percent: int, tile: pa.Table) -> Records:
    """Return union-find edges that merge the components of matching probing and indexed members."""
    members = tile.to_pylist()
    parents = {member["component"]: member["component"] for member in members}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for probing, indexed, _, min_overlap in _expand_candidate_pairs(members, percent):
        for (a, a_bits), (b, b_bits) in product(probing, indexed):
            if (
                parents[a] != parents[b]
                and (a_bits & b_bits).bit_count() >= min_overlap
            ):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parents[max_root] = parents[a] = parents[b] = min_root
    return [
        {"node": node, "parent": find_root(node)}
        for node in parents
        if find_root(node) != node
    ]


def count_tile(percent: int, tile: pa.Table) -> Records:
    """Count each probing member's matches among the indexed members, weighted by their `copies`.

    Each member must be its own component. A pair can occur at several hubs, so it is counted only
    at the hub of its first common run.
    """
    members, link_counts = tile.to_pylist(), Counter()
    copies = {member["component"]: member["copies"] for member in members}
    hub_runs = {run for member in members for run in member["hub_runs"]}
    for probing, indexed, run, min_overlap in _expand_candidate_pairs(members, percent):
        if run in hub_runs:
            for (a, a_bits), (b, b_bits) in product(probing, indexed):
                if a != b and (a_bits & b_bits).bit_count() >= min_overlap:
                    link_counts[a] += copies[b]
    return [{"doc_id": doc_id, "links": count} for doc_id, count in link_counts.items()]
