"""Jaccard similarity over families: clusters of sets delta-encoded against a similar leader.

Each member is its leader P plus an edit vector a, which is +1 for added tokens and -1 for removed
ones. Its intersection size with a member Q + b of another family is P.Q + a.Q + P.b + a.b. The
leaders are therefore intersected once, and all other intersection sizes are derived from the edits
alone (answer-level skipping).
"""

from collections.abc import Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.arrays import list_lengths, lengths_to_parent_indices, ranges
from larder.llm.components import LINKS_SCHEMA, NODE_TYPE, summarise_links
from larder.llm.frames import salt_large_groups, stage

# Larger near-duplicate groups are split into several families to distribute their comparisons.
FAMILY_MEMBERS = 256
FAMILY_TOKENS = 250_000
# Minimum Jaccard similarity between a member and its leader, in percent. Affects performance only.
KINSHIP = 50

_EDITS_AT_ONCE = 4096
_FAMILIES = f"""
    leader array<long>,
    members array<struct<node: {NODE_TYPE}, size: long, copies: long, edits: array<long>>>,
    prefix struct<token: array<long>, size: array<long>, reach: array<long>>
"""

Batches = Iterator[pa.RecordBatch]


def meets_jaccard_threshold[T: (int, np.ndarray, Column)](
    overlap: T, size: T, other_size: T, percent: int
) -> T:
    return 100 * overlap >= percent * (size + other_size - overlap)


def build_families(distinct_sets: DataFrame, percent: int) -> DataFrame:
    """Stage one row per `family`, with its `leader`, `members` and `prefix` index entries."""
    weight = F.greatest(F.lit(1 / FAMILY_MEMBERS), F.col("size") / FAMILY_TOKENS)
    sets = F.sort_array(F.collect_list(F.struct("node", "size", "copies", "tokens")))
    salted_groups = salt_large_groups(
        distinct_sets, ["anchor"], weight, F.col("node")
    ).groupBy("anchor", "part")
    build_batches = partial(
        _build_family_batches, percent, to_arrow_schema(StructType.fromDDL(_FAMILIES))
    )
    families = salted_groups.agg(sets.alias("sets")).mapInArrow(
        build_batches, _FAMILIES
    )
    return stage(families.withColumn("family", F.monotonically_increasing_id()))


def link_families(families: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Return links (`LINKS_SCHEMA`) within each family and between each family pair `a`, `b`."""
    family_struct = F.struct("family", "leader", "members")
    left = families.select(F.col("family").alias("a"), family_struct.alias("left"))
    right = families.select(F.col("family").alias("b"), family_struct.alias("right"))
    cross_pairs = pairs.join(left, "a").join(right, "b").select("left", "right")
    self_pairs = left.where(F.size("left.members") > 1).select(
        "left", F.col("left").alias("right")
    )
    return cross_pairs.unionByName(self_pairs).mapInArrow(
        partial(_link_family_batches, percent), LINKS_SCHEMA
    )


def _build_family_batches(percent: int, schema: pa.Schema, batches: Batches) -> Batches:
    for batch in batches:
        families = [
            family
            for sets in batch["sets"]
            for family in _cluster_by_leader(sets.as_py(), percent)
        ]
        yield pa.RecordBatch.from_pylist(families, schema)


def _cluster_by_leader(
    sets: list[dict[str, Any]], percent: int
) -> Iterator[dict[str, Any]]:
    """Assign each set to the first sufficiently similar leader, or make it a new leader."""
    families: list[tuple[set[int], list[dict[str, Any]]]] = []
    for member in sets:
        tokens = set(np.frombuffer(member["tokens"], np.int64).tolist())
        for leader, members in families:
            if meets_jaccard_threshold(
                len(tokens & leader), len(tokens), len(leader), KINSHIP
            ):
                members.append(member | {"edits": list(tokens ^ leader)})
                break
        else:
            families.append((tokens, [member | {"edits": []}]))
    for leader, members in families:
        sorted_leader = np.sort(np.fromiter(leader, np.int64))
        yield {
            "leader": sorted_leader,
            "members": members,
            "prefix": _build_prefix_entries(members, percent),
        }


def _build_prefix_entries(
    members: list[dict[str, Any]], percent: int
) -> dict[str, np.ndarray]:
    """Build a prefix filter entry for each token that can be the first common token of a match.

    Each entry has the `size` of the smallest member with that token in its prefix, and the
    `reach`: the largest set size a member can still match, given its tokens from this position on.
    """
    sizes = np.array([member["size"] for member in members])
    member_tokens = [np.frombuffer(member["tokens"], np.int64) for member in members]
    n_tokens = np.array([len(tokens) for tokens in member_tokens])
    prefix_lengths = n_tokens - (percent * sizes + 99) // 100 + 1
    member_indices = lengths_to_parent_indices(prefix_lengths)
    n_remaining = n_tokens[member_indices] - ranges(0, prefix_lengths)

    prefixes = np.concatenate(
        [tokens[:length] for tokens, length in zip(member_tokens, prefix_lengths)]
    )
    tokens, index = np.unique(prefixes, return_inverse=True)
    min_sizes = np.full(len(tokens), sizes.max())
    max_match_sizes = np.zeros(len(tokens), np.int64)
    np.minimum.at(min_sizes, index, sizes[member_indices])
    np.maximum.at(
        max_match_sizes,
        index,
        n_remaining * (100 + percent) // percent - sizes[member_indices],
    )
    return {"token": tokens, "size": min_sizes, "reach": max_match_sizes}


class _Family(NamedTuple):
    leader: np.ndarray
    members: pa.StructArray
    edits: np.ndarray
    editors: np.ndarray

    def in_leader(self, tokens: np.ndarray) -> np.ndarray:
        return (
            self.leader.take(np.searchsorted(self.leader, tokens), mode="clip")
            == tokens
        )

    def signs(self) -> np.ndarray:
        return np.where(self.in_leader(self.edits), -1, 1)

    def gains(self, other: "_Family") -> np.ndarray:
        """Return how much each member's edits change its overlap with the other family's leader."""
        deltas = self.signs() * other.in_leader(self.edits)
        return np.bincount(self.editors, deltas, len(self.members))

    def edit_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return the member-by-token matrix of signed edits. `tokens` must be sorted."""
        matrix = np.zeros((len(self.members), len(tokens)))
        mask = np.isin(self.edits, tokens)
        matrix[self.editors[mask], np.searchsorted(tokens, self.edits[mask])] = (
            self.signs()[mask]
        )
        return matrix


def _load(family: pa.StructScalar) -> _Family:
    leader = family["leader"].values.to_numpy()
    members = family["members"].values
    edits = members.field("edits")
    return _Family(
        leader,
        members,
        edits.flatten().to_numpy(),
        lengths_to_parent_indices(list_lengths(edits)),
    )


def _intersection_sizes(left: _Family, right: _Family) -> np.ndarray:
    leader_overlap = np.count_nonzero(left.in_leader(right.leader))
    overlaps = leader_overlap + left.gains(right)[:, None] + right.gains(left)
    common_edits = np.intersect1d(left.edits, right.edits)
    for start in range(0, len(common_edits), _EDITS_AT_ONCE):
        tokens = common_edits[start : start + _EDITS_AT_ONCE]
        overlaps = overlaps + left.edit_matrix(tokens) @ right.edit_matrix(tokens).T
    return overlaps


def _links(left: _Family, right: _Family, is_self_pair: bool, percent: int) -> pa.Table:
    left_sizes, right_sizes = (
        family.members.field("size").to_numpy() for family in (left, right)
    )
    is_match = meets_jaccard_threshold(
        _intersection_sizes(left, right), left_sizes[:, None], right_sizes, percent
    )
    rows, columns = np.nonzero(np.triu(is_match, 1) if is_self_pair else is_match)
    members = (
        left.members
        if is_self_pair
        else pa.concat_arrays([left.members, right.members])
    )
    columns = columns + len(members) - len(right.members)
    return summarise_links(
        members.field("node"), members.field("copies").to_numpy(), rows, columns
    )


def _link_family_batches(percent: int, batches: Batches) -> Batches:
    for batch in batches:
        tables = [
            _links(
                _load(left), _load(right), left["family"] == right["family"], percent
            )
            for left, right in zip(batch["left"], batch["right"])
        ]
        yield from pa.concat_tables(tables).combine_chunks().to_batches()
