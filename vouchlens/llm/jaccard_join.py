"""Jaccard similarity join that emits enough links to recover the exact connected components.

Shingle sets that share a signature are candidates, but a cluster of near duplicates must not be
expanded into all its pairs. Each set is therefore first verified against a single central set and,
if they are similar, takes that set's key as its label. This leaves the signatures shared across
labels. Sets with those signatures are grouped into families, and families are assigned to blocks
of bounded size. A tile is a pair of blocks that share such a signature. One task joins the families
in each tile, verifying every candidate pair that it does not already know to be connected.

Link counting uses the same tiles, but gives each set its own label and skips no candidates.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from vouchlens.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from vouchlens.llm.corpus import settle
from vouchlens.llm.prefix_signatures import compute_signatures, meets_jaccard_threshold
from vouchlens.operators.joins import lookup_join, with_group_totals

# Signatures probed per set to find its central set. The tile join finds any links this misses.
_STAR_SIGNATURES = 16
_BLOCK_SHINGLES = 1 << 19
# Tile cost grows with the product of its blocks' set counts, so tiny sets get a minimum weight.
_MIN_SET_WEIGHT = 1 << 10
# Approximate number of families per salt bucket when joining a signature to its blocks.
_FAMILIES_PER_SALT = 64
# Families smaller than this fraction of a block are pooled; otherwise most tiles would be tiny.
_POOLED_SHARE = 1 / 8
_SIGNATURE_BATCH_SIZE = 256
_SIGNATURE_SCHEMA = (
    "key long, size long, centrality long, signature array<long>, reach array<long>"
)


def compute_set_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute signatures for the output of ``ShingleSets.linkable``, used by both joins below."""

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
                yield _compute_signature_batch(
                    batch.slice(start, _SIGNATURE_BATCH_SIZE), threshold
                )

    return settle(sets.mapInArrow(compute_batches, _SIGNATURE_SCHEMA))


def find_spanning_links(
    sets: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return verified ``src``/``dst`` key pairs spanning each component of the similarity graph."""

    def join_tile(tile: pa.Table) -> pa.Table:
        src, dst = (
            np.array(list(_Tile(tile, threshold).links()), np.int64).reshape(-1, 2).T
        )
        return pa.table({"src": tile["key"].take(src), "dst": tile["key"].take(dst)})

    star_links = _star_links(signatures, sets, threshold)
    linked = signatures.join(star_links.withColumnRenamed("src", "key"), "key", "left")
    tiles = _group_by_tile(
        sets, linked.withColumn("label", F.coalesce("dst", "key")), threshold
    )
    return star_links.unionByName(
        settle(tiles.applyInArrow(join_tile, "src long, dst long"))
    )


def compute_link_counts(
    sets: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each ``key`` that has similar sets, return the sum of their ``copies`` as ``partners``.

    Each candidate pair is verified in the one tile that contains both sets. Tiles emit only sums.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        partners = _Tile(tile, threshold).partner_sums(tile["copies"].to_numpy())
        return pa.table({"key": tile["key"], "partners": partners}).filter(partners > 0)

    tiles = _group_by_tile(
        sets, signatures.withColumn("label", F.col("key")), threshold
    )
    tile_counts = tiles.applyInArrow(count_tile_links, "key long, partners long")
    return settle(tile_counts.groupBy("key").agg(F.sum("partners").alias("partners")))


def _group_by_tile(
    sets: DataFrame, labelled: DataFrame, threshold: Fraction
) -> GroupedData:
    """Group the sets that may link to another label by the tiles where those links can occur."""
    members = _assign_blocks(_find_cross_label_candidates(labelled, threshold))
    return (
        _assign_tiles(members)
        .join(
            members.select("family", "key", "label", "open.signature", "open.reach"),
            "family",
        )
        .join(sets.drop("levels"), "key")
        .groupBy("low", "high")
    )


def _compute_signature_batch(
    sets: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    centralities, signatures, reaches = [], [], []
    for size, shingles, level_list in zip(
        sets["size"].to_pylist(), sets["shingles"], sets["levels"]
    ):
        levels = level_list.values.to_numpy()
        reach_by_signature = compute_signatures(
            shingles.values.to_numpy(), levels, size, threshold
        )
        signatures.append(sorted(reach_by_signature))
        reaches.append([reach_by_signature[signature] for signature in signatures[-1]])
        # Centrality is highest for a set with all of its cluster's common shingles and few others.
        centralities.append(
            int(2 * np.sum(levels - 1) - size * (levels[len(levels) // 2] - 1.0))
        )
    new_columns = {
        "centrality": centralities,
        "signature": signatures,
        "reach": reaches,
    }
    return pa.record_batch({"key": sets["key"], "size": sets["size"], **new_columns})


def _star_links(
    signatures: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return at most one verified link from each set to a more central set."""
    probes = signatures.select(
        F.col("key").alias("src"),
        F.struct("centrality", "key").alias("own"),
        F.explode(F.slice("signature", 1, _STAR_SIGNATURES)).alias("signature"),
    )
    pairs = settle(
        with_group_totals(probes, ["signature"], spread_by=["src"], centre=F.max("own"))
        .groupBy("src")
        .agg(F.max("centre")["key"].alias("dst"))
        .filter("src != dst")
    )
    centres = sets.selectExpr(
        "key AS dst", "size AS centre_size", "shingles AS centre_shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "centre_shingles")).cast("long")
    return settle(
        lookup_join(pairs, centres, ["dst"], spread_by=["src"], how="inner")
        .join(sets.withColumnRenamed("key", "src"), "src")
        .filter(
            meets_jaccard_threshold(
                overlap, F.col("size"), F.col("centre_size"), threshold
            )
        )
        .select("src", "dst")
    )


def _find_cross_label_candidates(labelled: DataFrame, threshold: Fraction) -> DataFrame:
    """Return sets that may link to another label, with their ``open`` signatures and ``anchor``.

    A signature is open if it is shared across labels, and its hub is the label of its most central
    set. A set's anchor is the hub of its most frequent open signature.
    """
    postings = labelled.select(
        "key",
        "size",
        "centrality",
        "label",
        F.inline(F.arrays_zip("signature", "reach")),
    )
    shared_signatures = settle(
        postings.groupBy("signature")
        .agg(
            F.expr("min(label) != max(label) AS is_open"),
            F.expr("count(*) AS holders"),
            F.expr("min(size) AS least_size"),
            F.expr("max_by(label, centrality) AS hub"),
        )
        .filter("is_open")
    )
    return settle(
        lookup_join(
            postings, shared_signatures, ["signature"], spread_by=["key"], how="inner"
        )
        .filter(
            meets_jaccard_threshold(
                F.col("reach"), F.col("size"), F.col("least_size"), threshold
            )
        )
        .groupBy("key", "size", "label")
        .agg(
            F.max_by("hub", "holders").alias("anchor"),
            F.collect_list(F.struct("signature", "reach", "hub")).alias("open"),
        )
    )


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each set to a ``family`` of sets with the same anchor, and each family to a ``block``.

    Sets labelled with their anchor are separated from the rest, since they need not be compared
    with each other. Groups too large for one block are split into several families.
    """
    fill_ratio = F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT))) / _BLOCK_SHINGLES
    pool_size = math.ceil(candidates.agg(fill_ratio).first()[0] or 1)
    group_keys = ["anchor", "is_own"]
    flagged = candidates.withColumn("is_own", F.col("label") == F.col("anchor"))
    weighted = with_group_totals(
        flagged, group_keys, spread_by=["key"], filled=fill_ratio
    )
    family = F.xxhash64(*group_keys, F.pmod(F.xxhash64("key"), F.ceil("filled")))
    pooled_block = F.when(
        F.col("filled") < _POOLED_SHARE, F.pmod(F.xxhash64("anchor"), pool_size)
    )
    assigned = weighted.withColumns(
        {"family": family, "block": pooled_block.otherwise(family)}
    )
    return settle(assigned.select("family", "block", "key", "label", "open"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return each ``family`` with its ``block`` and the tiles (``low``, ``high``) that need it.

    A family whose only label for a signature is the hub is paired only with blocks that have other
    labels. Signatures with many families are salted so that no task enumerates all their pairs.
    """
    is_outside = F.expr("any(label != hub) AS is_outside")
    family_count = F.count("*").over(Window.partitionBy("signature"))
    postings = (
        members.select("family", "block", "label", F.inline("open"))
        .groupBy("signature", "family", "block")
        .agg(is_outside)
        .withColumn("salts", F.ceil(family_count / _FAMILIES_PER_SALT))
    )
    join_flag = F.expr(
        "explode(array_distinct(array(true, NOT has_outsiders))) AS is_outside"
    )
    blocks = (
        postings.groupBy("signature", "salts", F.col("block").alias("other"))
        .agg(F.bool_or("is_outside").alias("has_outsiders"))
        .withColumn("salt", F.expr("explode(sequence(0L, salts - 1))"))
        .select("signature", "salt", "other", join_flag)
    )
    tile_exprs = ("least(block, other) AS low", "greatest(block, other) AS high")
    salted = postings.withColumn("salt", F.pmod("family", "salts"))
    block_pairs = salted.join(blocks, ["signature", "is_outside", "salt"])
    return block_pairs.selectExpr("family", "block", *tile_exprs).distinct()


class _Tile:
    """A similarity join of two blocks, or a self-join of one. Sets are identified by row index."""

    def __init__(self, sets: pa.Table, threshold: Fraction) -> None:
        self._threshold = threshold
        self._blocks = sets["block"].to_numpy()
        self._sizes = sets["size"].to_numpy()
        self._labels = sets["label"].to_numpy().copy()
        shingles = (
            pc.list_flatten(sets["shingles"]).combine_chunks().dictionary_encode()
        )
        self._shingles = shingles.indices.to_numpy()
        self._shingle_counts = pc.list_value_length(sets["shingles"]).to_numpy()
        self._shingle_offsets = lengths_to_offsets(self._shingle_counts)
        self._is_probed = np.zeros(len(shingles.dictionary), bool)
        self._signatures = pc.list_flatten(sets["signature"]).to_numpy()
        self._reaches = pc.list_flatten(sets["reach"]).to_numpy()
        self._signature_counts = pc.list_value_length(sets["signature"]).to_numpy()

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield similar pairs, each of which merges two previously unconnected labels."""
        for probe, candidates in self._candidates():
            # One link prunes all candidates with that label, so start with a small batch.
            step = 4
            while len(
                candidates := candidates[
                    self._labels[candidates] != self._labels[probe]
                ]
            ):
                batch = candidates[:step]
                candidates = candidates[step:]
                step = 4 * step
                for match in batch[self._are_similar(probe, batch)]:
                    if self._labels[match] != self._labels[probe]:
                        self._labels[self._labels == self._labels[probe]] = (
                            self._labels[match]
                        )
                        yield probe, match

    def partner_sums(self, weights: np.ndarray) -> np.ndarray:
        """For each set, return the total weight of its similar sets in this tile."""
        sums = np.zeros(len(weights), np.int64)
        for probe, candidates in self._candidates():
            if len(candidates):
                matches = candidates[self._are_similar(probe, candidates)]
                sums[probe] += weights[matches].sum()
                sums[matches] += weights[probe]
        return sums

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set in the smaller block with its signature candidates in the other block."""
        blocks, counts = np.unique(self._blocks, return_counts=True)
        is_probe = self._blocks == blocks[counts.argmin()]
        set_ids = parent_indices(self._signature_counts)
        offsets = lengths_to_offsets(self._signature_counts)
        postings = np.flatnonzero(~is_probe[set_ids] | (len(blocks) == 1))
        postings = postings[np.argsort(self._signatures[postings])]
        index = self._signatures[postings]
        reaches = self._reaches[postings]
        set_ids = set_ids[postings]
        starts = np.searchsorted(index, self._signatures)
        hit_counts = np.searchsorted(index, self._signatures, side="right") - starts
        for probe in np.flatnonzero(is_probe):
            if (self._labels == self._labels[probe]).all():
                return
            span = slice(offsets[probe], offsets[probe + 1])
            hits = concat_ranges(starts[span], hit_counts[span])
            hit_bounds = np.minimum(
                reaches[hits], np.repeat(self._reaches[span], hit_counts[span])
            )
            max_overlap = np.zeros(len(is_probe), np.int64)
            np.maximum.at(max_overlap, set_ids[hits], hit_bounds)
            is_candidate = meets_jaccard_threshold(
                max_overlap, self._sizes, self._sizes[probe], self._threshold
            )
            yield probe, np.flatnonzero(
                is_candidate[:probe] if len(blocks) == 1 else is_candidate
            )

    def _are_similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        shingles = self._shingles[
            self._shingle_offsets[probe] : self._shingle_offsets[probe + 1]
        ]
        counts = self._shingle_counts[candidates]
        self._is_probed[shingles] = True
        is_shared = self._is_probed[
            self._shingles[concat_ranges(self._shingle_offsets[candidates], counts)]
        ]
        self._is_probed[shingles] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
        return meets_jaccard_threshold(
            overlaps, self._sizes[candidates], self._sizes[probe], self._threshold
        )
