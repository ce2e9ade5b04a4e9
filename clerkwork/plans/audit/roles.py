"""Role mining: cluster users with similar access and propose permissions for each position.

An all-pairs comparison of an audit's users would be quadratic. Instead:

1. Identical permission sets are deduplicated into *profiles*, and only profiles are compared.
2. Profiles are ranked by user count, then by size, both descending. A profile becomes the cluster
   leader of a *role* unless it is similar to a higher-ranked leader, so no two leaders are similar.
3. Every other profile is assigned to the most similar leader in its audit, so each member meets the
   similarity threshold for its role's leader.
4. Pruning reduces comparisons without changing the result. MinHash (Broder, 1997) quickly finds a
   similar, higher-ranked match for most profiles. A prefix filter (Xiao et al., 2008) and a permission
   bitmap discard pairs that cannot reach the threshold.
5. A role's permissions are those held by a majority of its members, which excludes one-off grants.

Each profile stores its permissions as an integer array, so a pair is scored in the task that generates it.
Only profiles are shuffled or materialized, never pairs, whose count can grow quadratically with audit size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clerkwork.catalog import job
from clerkwork.operators.joins import fanout_join, lookup_join, salt_hot_keys
from clerkwork.operators.ordering import with_row_number
from clerkwork.operators.skew import (
    MIN_WINDOW_BYTES,
    find_hot_keys,
    meets_size_threshold,
)
from clerkwork.plans.audit.gaps import get_title_permissions
from clerkwork.plans.audit.sheets import parse_sheet_rows
from clerkwork.sources.share import read_share
from clerkwork.sources.sinks import save_table
from clerkwork.sources.tables import read_tables
from clerkwork.sources.workspace import (
    release_staged,
    resolve_output_folder,
    stage,
    stage_measured,
)

# A permission held by a single user is not evidence of a role.
MIN_HOLDERS = 2

_MINHASH_BUCKETS = 6
# A profile with more permissions than this is too wide to replicate once per permission.
_WIDE_THRESHOLD = 256
_ROLE_KEY = ["audit", "role"]
_USER_KEY = ["audit", "user_id"]
_MODEL_KEY = ["audit", "model"]
_PROFILE_KEY = ["audit", "pattern"]
_BLOCKING_KEY = ["audit", "meeting"]
_PERMISSION_KEY = ["audit", "permission"]
_POSITION_KEY = ["audit", "position_number"]


def assign_roles(grants: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Assign each user a ``role`` and compute their Jaccard ``similarity`` to it.

    ``grants`` holds distinct rows of ``audit``, ``user_id`` and ``permission`` and should be
    staged. A role is named after a representative user, whose permission set defines it. Users with
    disjoint permissions are never similar, and users with identical permissions always are.
    """
    min_similarity = min(1.0, min_similarity)
    users = stage(_encode_permission_sets(grants))
    profiles = stage(_build_profiles(users))
    matches = _match_all_leaders(
        profiles, _select_cluster_leaders(profiles, min_similarity), min_similarity
    )
    nearest = matches.groupBy(*_MODEL_KEY).agg(
        F.max(F.struct("similarity", "leader")).alias("best")
    )
    roles = profiles.join(nearest, _MODEL_KEY).selectExpr(
        *_PROFILE_KEY, "best.leader as role", "best.similarity as similarity"
    )
    return lookup_join(users, roles, _PROFILE_KEY, "inner").select(
        *_USER_KEY, "role", "similarity"
    )


def derive_role_permissions(
    members: DataFrame, grants: DataFrame, min_holders: int = MIN_HOLDERS
) -> DataFrame:
    """Return permissions held by over half of a role's members and at least ``min_holders``, with their ``support``."""
    role_sizes = members.groupBy(*_ROLE_KEY).agg(F.count("*").alias("role_size"))
    member_grants = lookup_join(
        grants, members.select(*_USER_KEY, "role"), _USER_KEY, "inner"
    )
    holder_counts = member_grants.groupBy(*_ROLE_KEY, "permission").agg(
        F.count("*").alias("holders")
    )
    shared = lookup_join(
        holder_counts.filter(F.col("holders") >= min_holders),
        role_sizes,
        _ROLE_KEY,
        "inner",
    )
    majority_permissions = shared.filter("2 * holders > role_size")
    return majority_permissions.selectExpr(
        *_ROLE_KEY, "permission", "role_size", "holders / role_size as support"
    )


def propose_permissions(
    members: DataFrame,
    grants: DataFrame,
    positions: DataFrame,
    min_holders: int = MIN_HOLDERS,
) -> DataFrame:
    """Propose the permissions of each position's most common role (see ``derive_role_permissions``).

    ``positions`` holds distinct rows of ``audit``, ``user_id`` and ``position_number``. ``position_users``
    counts the position's audited users, and ``users_in_role`` counts those assigned to that role.
    """
    top_roles = (
        lookup_join(positions, members, _USER_KEY, "inner")
        .groupBy(*_POSITION_KEY, "role")
        .count()
        .groupBy(*_POSITION_KEY)
        .agg(
            F.min_by("role", F.struct(F.negate("count"), "role")).alias("role"),
            F.sum("count").alias("position_users"),
            F.max("count").alias("users_in_role"),
        )
    )
    return fanout_join(
        top_roles,
        derive_role_permissions(members, grants, min_holders),
        _ROLE_KEY,
        "inner",
    ).select(
        *_POSITION_KEY,
        "permission",
        "support",
        "role",
        "role_size",
        "position_users",
        "users_in_role",
    )


@job
def access_role_mining(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_similarity: float = 0.5,
    min_holders: int = MIN_HOLDERS,
) -> DataFrame:
    """Cluster audited users into candidate roles and propose permissions for each position based on its role.

    Returns the proposals and saves each user's role to ``role_members``.
    """
    entries = read_share(spark, data_dir)
    grants = parse_sheet_rows(entries, "report").selectExpr(
        *_USER_KEY, "report_title as permission"
    )
    out = resolve_output_folder(spark, out_dir, "access_role_mining")
    return _mine_roles(
        grants, parse_sheet_rows(entries, "users"), out, min_similarity, min_holders
    )


@job
def position_permission_bundles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_similarity: float = 0.5,
    min_holders: int = MIN_HOLDERS,
) -> DataFrame:
    """Mine roles from the access table, with titles mapped to permissions, and propose a bundle for each position."""
    access, titles = read_tables(spark, data_dir, "audit_access", "audit_titles")
    access = access.withColumnRenamed("audit_id", "audit")
    mapped = lookup_join(
        access.drop("position_number"),
        get_title_permissions(titles),
        ["report_title"],
        "inner",
    )
    grants = mapped.selectExpr(*_USER_KEY, "permission_name as permission")
    out = resolve_output_folder(spark, out_dir, "position_permission_bundles")
    return _mine_roles(grants, access, out, min_similarity, min_holders)


def _mine_roles(
    grants: DataFrame,
    positions: DataFrame,
    out: str,
    min_similarity: float,
    min_holders: int,
) -> DataFrame:
    grants = stage(grants.dropna().distinct())
    members = save_table(assign_roles(grants, min_similarity), f"{out}/role_members")
    positions = positions.select(*_USER_KEY, "position_number").dropna().distinct()
    return propose_permissions(members, grants, positions, min_holders)


def _encode_permission_sets(grants: DataFrame) -> DataFrame:
    """Encode each user's permissions as a sorted integer array (``pattern``), numbered from 1 per audit, rarest first."""
    holder_counts = stage(
        grants.groupBy(*_PERMISSION_KEY).agg(F.count("*").alias("holders"))
    )
    ranked = with_row_number(
        holder_counts, ["audit"], ["holders", "permission"], "place"
    )
    codes = ranked.selectExpr(*_PERMISSION_KEY, "int(place) as code")
    encoded = lookup_join(grants, codes, _PERMISSION_KEY, "inner").select(
        *_USER_KEY, "code"
    )
    return (
        encoded.repartition(*_USER_KEY)
        .groupBy(*_USER_KEY)
        .agg(F.expr("sort_array(collect_list(code)) as pattern"))
    )


def _build_profiles(users: DataFrame) -> DataFrame:
    """Return each distinct permission set with its representative user (``model``), ``rank`` and 64-bit ``bitmap``."""
    # Break ties by hash: ordered by user ID, a chain of similar profiles would need one iteration per leader.
    representative = F.min("user_id")
    size = F.size("pattern").alias("size")
    rank = F.struct(
        F.count("*").alias("users"),
        size,
        F.xxhash64(representative).alias("lot"),
        representative.alias("model"),
    )
    bitmap = F.expr(
        "aggregate(pattern, 0L, (bits, code) -> bits | shiftleft(1L, code % 64))"
    )
    return (
        users.groupBy(*_PROFILE_KEY)
        .agg(representative.alias("model"), rank.alias("rank"))
        .withColumn("bitmap", bitmap)
    )


def _select_cluster_leaders(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Return the profiles that are not similar to any higher-ranked leader.

    In each iteration, pending profiles that outrank all similar pending profiles become leaders, and their
    matches are removed. This resolves at least the top-ranked profile of each audit, so the loop always terminates.
    """
    pending, leaders = profiles, None
    while True:
        candidates = stage(
            pending.join(
                _match_bucket_leaders(pending, min_similarity), _MODEL_KEY, "anti"
            )
        )
        higher_ranked = _match_all_leaders(pending, candidates, min_similarity).filter(
            "outranks"
        )
        new_leaders = stage(
            candidates.join(
                higher_ranked.selectExpr("audit", "leader as model").distinct(),
                _MODEL_KEY,
                "anti",
            )
        )
        resolved = (
            _match_all_leaders(pending, new_leaders, min_similarity)
            .select(*_MODEL_KEY)
            .distinct()
        )
        pending, metrics = stage_measured(
            pending.join(resolved, _MODEL_KEY, "anti"), undecided=F.count("*")
        )
        release_staged(candidates)
        leaders = new_leaders if leaders is None else leaders.union(new_leaders)
        if not metrics["undecided"]:
            return leaders


def _match_bucket_leaders(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Match each profile (``model``) to the higher-ranked ``leader`` of each of its MinHash buckets, if similar."""
    bucket_key = ["audit", "seed", "min_hash"]
    min_hashes = [
        F.expr(f"array_min(transform(pattern, code -> hash(code, {seed})))")
        for seed in range(_MINHASH_BUCKETS)
    ]
    bucketed = profiles.select(
        "*", F.posexplode(F.array(*min_hashes)).alias("seed", "min_hash")
    )
    top_ranked = bucketed.groupBy(*bucket_key).agg(
        F.max(F.struct("rank", "pattern")).alias("best")
    )
    leaders = top_ranked.selectExpr(
        *bucket_key, "best.rank as top", "best.pattern as top_pattern"
    )
    pairs = _join_candidates(
        bucketed.select(*bucket_key, "rank", "pattern"),
        leaders,
        bucket_key,
        fans_out=False,
    )
    return _filter_similar_pairs(pairs.filter("rank < top"), min_similarity)


def _match_all_leaders(
    profiles: DataFrame, leaders: DataFrame, min_similarity: float
) -> DataFrame:
    """Match each profile (``model``) to every similar ``leader`` in its audit, including self-matches.

    A pair appears once per shared blocking key, so aggregate the result before shuffling it.
    A bit set in only one of the two bitmaps implies at least one permission that they do not share.
    """
    profile_blocks = _explode_blocking_keys(
        profiles, min_similarity, side=-1, other_side=-2
    )
    leader_blocks = _explode_blocking_keys(
        leaders, min_similarity, side=-2, other_side=-1
    ).selectExpr(
        *_BLOCKING_KEY,
        "rank as top",
        "pattern as top_pattern",
        "bitmap as top_bitmap",
        "remaining as top_remaining",
    )
    max_overlap = F.least(
        "remaining",
        "top_remaining",
        F.expr("rank.size - bit_count(bitmap & ~top_bitmap)"),
        F.expr("top.size - bit_count(top_bitmap & ~bitmap)"),
    )
    can_meet_threshold = (
        max_overlap / (F.expr("rank.size + top.size") - max_overlap) >= min_similarity
    )
    pairs = _join_candidates(
        profile_blocks, leader_blocks, _BLOCKING_KEY, fans_out=True
    )
    return _filter_similar_pairs(pairs.filter(can_meet_threshold), min_similarity)


def _explode_blocking_keys(
    profiles: DataFrame, min_similarity: float, side: int, other_side: int
) -> DataFrame:
    """Explode each profile into one row per blocking key (``meeting``) for the similarity join.

    The overlap of two profiles is at most the permissions ``remaining`` in either, starting from their rarest
    shared one. Only permissions with enough remaining are used as keys, which excludes most of the very common ones.
    Wide profiles instead match each other on key 0, and other sufficiently large profiles on the negative key ``side``.
    """
    size = F.col("rank.size")
    prefix = F.filter(
        "pattern", lambda _, index: (size - index) / size >= min_similarity
    )
    wide_match_key = F.when(size / _WIDE_THRESHOLD >= min_similarity, other_side)
    keys = F.when(size > _WIDE_THRESHOLD, F.lit([0, side])).otherwise(
        F.array_append(prefix, wide_match_key)
    )
    exploded = profiles.select(
        "*", F.posexplode(keys).alias("place", "meeting")
    ).filter("meeting is not null")
    remaining = F.expr("rank.size - if(meeting > 0, place, 0)")
    return exploded.select(
        *_BLOCKING_KEY, "rank", "pattern", "bitmap", remaining.alias("remaining")
    )


def _join_candidates(
    own: DataFrame, other: DataFrame, on: list[str], fans_out: bool
) -> DataFrame:
    """Join exploded profiles, salting hot keys. Set ``fans_out`` if ``other`` may have duplicate join keys.

    Exploded profiles are far larger than Spark's file-based size estimate. They are therefore never
    broadcast, and hot key detection uses the lower size threshold intended for windows.
    """
    hot_keys = None
    if meets_size_threshold(MIN_WINDOW_BYTES, own):
        hot_keys = find_hot_keys(own, on, other if fans_out else None)
    own, other, salted_key = salt_hot_keys(own, other, on, hot_keys)
    return own.join(other.hint("merge"), salted_key)


def _filter_similar_pairs(pairs: DataFrame, min_similarity: float) -> DataFrame:
    """Keep the profile (``rank``) and leader (``top``) pairs whose exact Jaccard ``similarity`` meets the threshold."""
    overlaps = pairs.selectExpr(
        "audit",
        "rank.model as model",
        "top.model as leader",
        "rank > top as outranks",
        "rank.size + top.size as sizes",
        # A single-element explode evaluates the intersection once, and only for pairs that pass the cheaper filters.
        "explode(array(size(array_intersect(pattern, top_pattern)))) as shared",
    ).filter("shared > 0")
    scored = overlaps.selectExpr(
        *_MODEL_KEY, "leader", "outranks", "shared / (sizes - shared) as similarity"
    )
    return scored.filter(F.col("similarity") >= min_similarity)
