"""Near-duplicate document detection using an exact Jaccard similarity join on shingles."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.corpus import Corpus, settle
from vouchlens.llm.jaccard_join import (
    compute_link_counts,
    compute_set_signatures,
    find_spanning_links,
)
from vouchlens.llm.shingle_sets import ShingleSets
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.graph.components import connected_components
from vouchlens.operators.joins import lookup_join, with_group_totals
from vouchlens.workspace import RollingCheckpoint, temporary_pins


def group_near_duplicates(
    docs: DataFrame, min_percent: int = 75, width: int = 5, count_links: bool = False
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, and ``is_representative`` (true for one row per group).

    A document's shingles are its distinct ``width``-word n-grams after ASCII lowercasing; a shorter
    text forms one shingle. Two documents are linked if their Jaccard similarity is at least
    ``min_percent`` percent. ``component_id`` is the smallest id in the connected component, or null
    if all its ids are null. A text without words has an empty shingle set and always forms its own
    group, even if it is duplicated.

    ``count_links`` also adds ``n_links``, the number of other rows that a row links to directly.
    Exact duplicates add no cost, but every pair of distinct near duplicates must then be compared.

    No links are lost to sampling or caps, and all shingles are used regardless of text length.
    Shingles are compared by their 64-bit hashes.
    """
    corpus = Corpus.of(docs)
    return corpus.attach(
        _find_duplicate_groups(corpus, min_percent, width, count_links).drop("group")
    )


def drop_near_duplicates(
    docs: DataFrame,
    earlier: DataFrame | None = None,
    min_percent: int = 75,
    width: int = 5,
) -> DataFrame:
    """Keep only the representatives from :func:`group_near_duplicates`, with columns unchanged.

    Line deduplication removes the shared lines that identify a near duplicate. To account for this,
    pass the documents from before that step as ``earlier``. Rows whose earlier versions share a
    group are then also deduplicated, keeping the smallest id. A row's earlier version must have the
    same id and contain the row's longest line. Rows without one are compared on current text only.
    """
    corpus = Corpus.of(docs)

    def find_duplicates() -> DataFrame:
        return (
            _find_duplicate_groups(corpus, min_percent, width)
            .filter("NOT is_representative")
            .select("key")
        )

    def find_prior_duplicates() -> DataFrame:
        prior = Corpus.of(earlier.select("doc_id", "text"))
        return _later_descendants(
            corpus, prior, _find_duplicate_groups(prior, min_percent, width)
        )

    searches = (
        [find_duplicates]
        if earlier is None
        else [find_duplicates, find_prior_duplicates]
    )
    return corpus.without(union_by_name(map(_materialize_and_release, searches)))


def _materialize_and_release(search: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint a search's result and release its intermediate tables before the next search."""
    checkpoint = RollingCheckpoint()
    with temporary_pins():
        return checkpoint.pin(search())


def _later_descendants(corpus: Corpus, prior: Corpus, groups: DataFrame) -> DataFrame:
    """Return ``corpus`` keys that trace back to a ``prior`` group, except the first per group."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    longest_line = F.expr(
        r"array_max(transform(split(text, '\n'), line -> (length(line), line))).line"
    )
    memberships = settle(groups.select("key", "group"))
    duplicate_groups = memberships.filter("key != group").select("group").distinct()
    lineage = settle(
        lookup_join(
            memberships, duplicate_groups, ["group"], spread_by=["key"], how="left_semi"
        )
        .join(prior.texts().select("key", "rank", line_hashes.alias("lines")), "key")
        .select("rank", F.explode("lines").alias("line"), "group")
        .groupBy("rank", "line")
        .agg(F.min("group").alias("group"))
    )
    current = settle(
        corpus.texts().select("key", "rank", F.xxhash64(longest_line).alias("line"))
    )
    matched = settle(
        lookup_join(current, lineage, ["rank", "line"], spread_by=["key"], how="inner")
    )
    first_key = F.min(F.struct("rank", "key"))["key"]
    with_first_key = with_group_totals(
        matched, ["group"], spread_by=["key"], first_key=first_key
    )
    return with_first_key.filter("key != first_key").select("key")


def _find_duplicate_groups(
    corpus: Corpus, min_percent: int, width: int, count_links: bool = False
) -> DataFrame:
    """Return the near-duplicate columns per ``key``, with its representative's key as ``group``."""
    if not 0 < min_percent <= 100 or width < 1:
        raise ValueError(
            "The similarity must be 1 to 100 percent, and the width at least 1."
        )
    threshold = Fraction(min_percent, 100)
    sets = ShingleSets(corpus, width)
    linkable = sets.linkable(threshold)
    signatures = compute_set_signatures(linkable, threshold)
    components = connected_components(
        find_spanning_links(linkable, signatures, threshold)
    )
    originals, count_columns = sets.originals, []
    if count_links:
        weighted = linkable.join(originals.select("key", "copies"), "key")
        originals = originals.join(
            compute_link_counts(weighted, signatures, threshold), "key", "left"
        )
        count_columns = [
            F.expr("coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links")
        ]

    sort_key = F.struct("rank", "key", "doc_id")
    labelled = settle(
        originals.join(components.withColumnRenamed("node", "key"), "key", "left")
        .withColumns({"own": sort_key, "leader": F.coalesce("leader", "key")})
        .drop("rank", "key", "doc_id", "size", "bucket")
    )
    groups = with_group_totals(
        labelled, ["leader"], spread_by=["fingerprint"], first=F.min("own")
    )
    representative = F.coalesce("first", sort_key)
    return lookup_join(
        sets.documents, groups, ["fingerprint"], spread_by=["key"]
    ).select(
        "key",
        representative["key"].alias("group"),
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative["key"] == F.col("key")).alias("is_representative"),
        *count_columns,
    )
