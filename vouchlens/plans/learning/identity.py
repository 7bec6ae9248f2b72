"""Entity resolution across referees, leads and members.

Records with the same ID are the same person. Other records are linked by phone and name
similarity, discounted by how many other people share that phone or name. Match weights are
estimated from the records themselves (:mod:`vouchlens.plans.learning.agreement`).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.text import empty_to_null, normalize_name, normalize_phone
from vouchlens.operators.frames import union_by_name
from vouchlens.operators.graph.components import connected_components
from vouchlens.operators.joins import (
    find_hot_keys_for_join,
    lookup_join,
    with_group_totals,
)
from vouchlens.operators.similarity import two_edit_pairs
from vouchlens.operators.small_groups import with_small_group_totals
from vouchlens.plans.learning.agreement import (
    match_probability,
    fit_match_weights,
    max_candidates_for_fuzzy_match,
    shared_letters,
)
from vouchlens.sources.parquet import replace_table
from vouchlens.sources.tables import Source, Tables, open_tables
from vouchlens.workspace import resolve_output_folder, pin

# Lowercase placeholders that staff enter for a missing name.
_PLACEHOLDER_NAMES = ("-", "n/a", "nan", "none", "null", "unknown")
_MAX_EDIT_DISTANCE = 2
_CHARS_PER_EDIT = 4
_MENTION_COLUMNS = ("node", "record", "name", "phone")


def referee_identity_resolution(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Assign a shared ``person_id`` to referee, lead and member records of the same person.

    Returns one row per referral's referee, member and lead, keyed by ``record_kind`` and
    ``record_id``, with its original ``known_id``. ``person_id`` is the person's smallest known ID.
    The result is written to ``people``, and the match weights for each agreement pattern to
    ``evidence``.
    """
    mentions = _extract_mentions(open_tables(spark, source))
    max_candidates = max_candidates_for_fuzzy_match(min_confidence)
    candidates = _candidate_pairs(_with_match_counts(mentions), max_candidates)
    pairs = _with_ambiguity_score(pin(_compare_pairs(candidates), compact=True))
    folder = resolve_output_folder(spark, output, "referee_identity_resolution")
    match_weights = replace_table(fit_match_weights(pairs), f"{folder}/evidence")

    # Broadcast the weights: there are only a few agreement patterns, regardless of pair count.
    weighted_pairs = pairs.join(F.broadcast(match_weights), ["phones", "names"])
    edges = weighted_pairs.filter(match_probability() >= min_confidence).select(
        "src", "dst"
    )
    people = _assign_person_ids(mentions, connected_components(edges))
    return replace_table(people, f"{folder}/people", compact=True)


def _assign_person_ids(mentions: DataFrame, components: DataFrame) -> DataFrame:
    """Assign person IDs by connected component, treating an unlinked ``node`` as one person."""
    # Only members can have multiple mentions, so only they need deduplication.
    is_member = F.col("record_kind") == "member"
    known_id = F.expr("if(node LIKE 'id:%', substr(node, 4), NULL)")
    record_keys = mentions.select("node", "record_kind", "record_id")
    records = record_keys.filter(~is_member).unionByName(
        record_keys.filter(is_member).distinct()
    )
    node_sizes = pin(records.groupBy("node").count().filter("count > 1"), compact=True)
    linked = with_group_totals(
        pin(
            components.join(node_sizes, "node", "left").fillna({"count": 1}),
            compact=True,
        ),
        ["leader"],
        spread_by=["node"],
        linked_id=F.coalesce(F.min(known_id), F.min("node")),
        linked_records=F.sum("count"),
    )
    person_lookup = node_sizes.join(linked.drop("leader", "count"), "node", "full")
    hot_keys = find_hot_keys_for_join(mentions, person_lookup, ["node"])
    return lookup_join(
        records, person_lookup, ["node"], spread_by=["record_id"], hot=hot_keys
    ).select(
        "record_kind",
        "record_id",
        known_id.alias("known_id"),
        F.coalesce("linked_id", known_id, "node").alias("person_id"),
        F.coalesce("linked_records", "count", F.lit(1)).alias("person_records"),
    )


def _extract_mentions(tables: Tables) -> DataFrame:
    """Extract each record's name and phone history. Mentions with the same ID share a ``node``."""
    referees = tables.referrals.selectExpr(
        "'referee' AS record_kind",
        "referral_id AS record_id",
        "referee_id AS known_id",
        "referee_name AS name",
        "referee_phone AS phone",
    )
    members = tables["user_logs"].selectExpr(
        "'member' AS record_kind",
        "user_id AS record_id",
        "user_id AS known_id",
        "name",
        "phone_number AS phone",
    )
    leads = tables["lead_logs"].selectExpr(
        "'lead' AS record_kind", "lead_id AS record_id", "lead_id AS known_id"
    )
    name = normalize_name("name")
    keys = {
        "name": F.when(~name.isin(*_PLACEHOLDER_NAMES), name),
        "phone": normalize_phone("phone"),
    }
    cleaned = union_by_name(
        [
            referees.withColumns(keys),
            members.withColumns(keys).distinct(),
            leads.distinct(),
        ]
    ).withColumn("known_id", empty_to_null("known_id"))
    node = F.expr("coalesce('id:' || known_id, record_kind || ':' || record_id)")
    return pin(cleaned.filter("record_id IS NOT NULL"), compact=True).withColumn(
        "node", node
    )


def _with_match_counts(mentions: DataFrame) -> DataFrame:
    """Return matchable mentions with their counts of names per phone and phones per name.

    ``first_alike`` references the representative mention with the same phone and name. Mentions
    without one get ``first_by_phone`` and ``first_by_name`` instead, preferring representatives
    that have both a name and a phone. A mention never references itself.
    """
    matchable = mentions.filter("name IS NOT NULL OR phone IS NOT NULL").selectExpr(
        "node",
        "xxhash64(record_kind, record_id, name, '', phone) AS record",
        "name",
        "phone",
    )
    is_incomplete = F.expr("phone IS NULL OR name IS NULL")

    def pick_representative(*columns: str) -> Column:
        return F.min_by(
            F.struct("node", "record", *columns), F.struct(is_incomplete, "record")
        )

    # If the name or phone is missing, add the node to the key so that each node counts separately.
    dedup_key = F.struct("name", "phone", F.when(is_incomplete, F.col("node")))
    keyed = matchable.select("node", "record", dedup_key.alias("holder"))
    grouped = with_small_group_totals(
        keyed, ["holder"], first=F.min_by(F.struct("node", "record"), "record")
    ).select("node", "record", "holder.name", "holder.phone", "first")
    is_representative = F.expr("record = first.record")
    counted = grouped.select(
        *_MENTION_COLUMNS,
        is_representative.alias("is_holder"),
        F.when(~is_representative & ~is_incomplete, F.col("first")).alias(
            "first_alike"
        ),
    )
    for key, other_col in (("phone", "name"), ("name", "phone")):
        aggs = {
            f"{key}_holders": F.count_if("is_holder"),
            "first": pick_representative(other_col),
        }
        representative = F.expr(
            "if(first_alike IS NULL AND record != first.record, first, NULL)"
        )
        counted = with_small_group_totals(pin(counted, compact=True), [key], **aggs)
        counted = counted.withColumn(f"first_by_{key}", representative).drop("first")
    can_pair = "first_alike IS NOT NULL OR first_by_phone IS NOT NULL OR first_by_name IS NOT NULL"
    return pin(counted.filter(f"{can_pair} OR phone_holders > 1"), compact=True)


def _candidate_pairs(mentions: DataFrame, max_candidates: float) -> DataFrame:
    """Generate candidate pairs (``a``, ``b``) with the frequencies of their shared values.

    Each mention is paired with one representative per blocking key: phone and name, phone, and
    name. Similarity is not transitive, so all names on a phone within edit distance 2 are also
    paired, unless the phone is too widely shared for such a pair to reach the match threshold.
    """
    variants = mentions.filter("is_holder AND phone IS NOT NULL AND name IS NOT NULL")
    eligible = _exclude_ambiguous_phones(
        variants.select(*_MENTION_COLUMNS, "phone_holders"), max_candidates
    )
    fuzzy_pairs = two_edit_pairs(eligible, ["phone"], "name").select(
        *(F.col(side).dropFields("phone_holders").alias(side) for side in "ab"),
        "a.phone_holders",
    )
    # Only these two candidate sets can overlap, so only they need deduplication.
    phone_pairs = union_by_name(
        [fuzzy_pairs, _pair_with_representative(mentions, "first_by_phone", ["phone"])]
    ).selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "phone_holders")
    return union_by_name(
        [
            _pair_with_representative(mentions, "first_alike", ["phone", "name"]),
            phone_pairs.distinct(),
            _pair_with_representative(mentions, "first_by_name", ["name"]),
        ]
    )


def _exclude_ambiguous_phones(variants: DataFrame, max_candidates: float) -> DataFrame:
    """Keep name variants on shared phones, unless digits in the names imply too many candidates."""
    distinct_numbers = F.count_distinct(_extract_digits("name")).alias("numbered")
    counts = (
        variants.filter(F.col("phone_holders") > max_candidates)
        .groupBy("phone")
        .agg(distinct_numbers)
    )
    ambiguous = pin(
        counts.filter(F.col("numbered") - 1 > max_candidates).select("phone")
    )
    shared = variants.filter("phone_holders > 1")
    eligible = lookup_join(
        shared, ambiguous, ["phone"], spread_by=["record"], how="left_anti"
    )
    return pin(eligible.select(*variants.columns), compact=True)


def _extract_digits(column: str) -> Column:
    return F.regexp_replace(column, r"\P{Nd}", "")


def _pair_with_representative(
    mentions: DataFrame, representative_col: str, keys: list[str]
) -> DataFrame:
    """Pair each mention with the one in ``representative_col``, which shares its ``keys``."""
    fields = (
        F.col(name if name in keys else f"{representative_col}.{name}").alias(name)
        for name in _MENTION_COLUMNS
    )
    return mentions.filter(F.isnotnull(representative_col)).select(
        F.struct(*_MENTION_COLUMNS).alias("a"),
        F.struct(*fields).alias("b"),
        *(f"{key}_holders" for key in keys),
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Classify each pair's ``phones`` and ``names`` agreement, and compare IDs if both exist.

    ``phone``, ``phone_holders`` and ``name_holders`` are null unless the pair agrees on that value.
    """
    phone_agreement = (
        F.when(F.expr("a.phone = b.phone"), "same")
        .when(F.expr("a.phone != b.phone"), "different")
        .otherwise("missing")
    )
    edit_distance = F.levenshtein("a.name", "b.name", _MAX_EDIT_DISTANCE)
    max_length = F.greatest(F.length("a.name"), F.length("b.name"))
    name_agreement = (
        F.when(F.expr("a.name = b.name"), "same")
        .when(edit_distance.between(1, max_length / _CHARS_PER_EDIT), "close")
        .when(F.expr("a.name != b.name"), "different")
        .otherwise("missing")
    )
    both_have_ids = F.expr("a.node LIKE 'id:%' AND b.node LIKE 'id:%'")
    return pairs.select(
        F.col("a.node").alias("src"),
        F.col("b.node").alias("dst"),
        phone_agreement.alias("phones"),
        name_agreement.alias("names"),
        F.when(both_have_ids, F.expr("a.node = b.node")).alias("kept_id"),
        F.expr("if(a.phone = b.phone, a.phone, NULL) AS phone"),
        "phone_holders",
        "name_holders",
        F.col("a.record").alias("src_record"),
        F.col("b.record").alias("dst_record"),
        (_extract_digits("a.name") == _extract_digits("b.name")).alias("same_digits"),
        shared_letters("a.name", "b.name").alias("letters"),
    )


def _with_ambiguity_score(pairs: DataFrame) -> DataFrame:
    """Add ``rivals``, the product of the counts of other people sharing each matched value.

    Similar spellings on one phone count as one person, so a person's own typos add no ambiguity.
    Names with different digits, such as "guest 1" and "guest 2" on a front desk phone, count
    separately because the numbers are there to distinguish people.
    """
    variant_edges = pairs.filter(
        "phones = 'same' AND names = 'close' AND same_digits"
    ).selectExpr(
        *(
            f"struct(phone, {side}_record AS record) AS {side}"
            for side in ("src", "dst")
        )
    )
    duplicate_counts = (
        connected_components(variant_edges)
        .groupBy("node.phone")
        .agg(F.expr("count_if(node != leader) AS repeats"))
    )
    phone_ambiguity = "greatest(phone_holders - coalesce(repeats, 0) - 1D, 1D)"
    ambiguity = f"{phone_ambiguity} * greatest(name_holders - 1D, 1D) AS rivals"
    # Skip the join when phone_holders <= 2: phone ambiguity is 1 regardless of spelling variants.
    needs_lookup = F.expr("coalesce(phone_holders, 0) > 2")
    joined = lookup_join(
        pairs.filter(needs_lookup),
        pin(duplicate_counts),
        ["phone"],
        spread_by=["src_record", "dst_record"],
    )
    all_pairs = union_by_name([pin(joined, compact=True), pairs.filter(~needs_lookup)])
    return all_pairs.selectExpr(
        "src", "dst", "phones", "names", ambiguity, "letters", "kept_id"
    )
