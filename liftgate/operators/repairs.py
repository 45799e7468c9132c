"""Deduplicate users and apply a revision feed to rows in the raw schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.joins import null_safe_join
from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.operators.population import variant_label
from liftgate.sources.schemas import FLAGS, MEMBER_KEYS

# Rejection reason for a raw row missing a required field, or null if none is missing.
MISSING_FIELD_REASON = """CASE
    WHEN user_id IS NULL THEN 'null_user_id'
    WHEN treatment IS NULL THEN 'null_treatment'
END"""

# Unique row id for a DataFrame read from Parquet files; distinguishes even exact duplicates.
FILE_POSITION = "struct(xxhash64(_metadata.file_path), _metadata.row_index)"

_HAS_REQUIRED_FIELDS = "user_id IS NOT NULL AND treatment IS NOT NULL"
_IN_BOTH_ARMS = "bool_or(treatment = 1) AND bool_or(treatment != 1)"
_DEDUP_ORDER_COLUMNS = ("loaded_at", "conversion", "visit", "exposure")


def deduplicate_user_rows(raw: DataFrame, row_id: str = FILE_POSITION) -> DataFrame:
    """Return each user's most recently loaded row, plus rejected rows with a ``reason``.

    Each retained row has its ``variant`` and the user's count of ``source_rows``. Ties are broken
    by highest outcomes, then ``row_id``. Rows without a user id or an assignment are rejected, as
    are users in both arms, whose outcomes cannot be attributed to either.

    Deduplication aggregates only a few columns and identifies the retained row by ``row_id``, an
    expression that must be unique per row. Wide rows are never aggregated and are joined only once.
    """
    complete = with_columns(
        raw.filter(_HAS_REQUIRED_FIELDS),
        _rank=f"struct({', '.join(_DEDUP_ORDER_COLUMNS)}, {row_id} AS id)",
    )
    user_stats = aggregate_by(
        complete,
        MEMBER_KEYS,
        _rows="count(*)",
        _conflict=_IN_BOTH_ARMS,
        _best="max(_rank)",
    )
    joined = null_safe_join(complete, user_stats.filter("_rows > 1"), MEMBER_KEYS)
    resolved = joined.filter("_rows IS NULL OR _conflict OR _rank = _best").selectExpr(
        *raw.columns,
        "IF(_conflict, 'in_both_arms', NULL) AS reason",
        "coalesce(_rows, 1) AS source_rows",
        f"{variant_label('treatment = 1')} AS variant",
    )
    incomplete = with_columns(
        raw.filter(f"NOT ({_HAS_REQUIRED_FIELDS})"), reason=MISSING_FIELD_REASON
    )
    return resolved.unionByName(incomplete, allowMissingColumns=True)


def latest_revisions(
    revisions: DataFrame, keys: Sequence[str] = MEMBER_KEYS
) -> DataFrame:
    """Return the latest revision for each user, breaking ties by highest revision id."""
    fields = f"revised_at, revision_id, is_deleted <=> true AS is_deleted, {', '.join(FLAGS)}"
    latest = aggregate_by(revisions, keys, latest=f"max(struct({fields}))")
    columns = ["revision_id", "revised_at", "is_deleted", *FLAGS]
    return latest.select(*keys, *(f"latest.{column}" for column in columns))


def apply_revisions(users: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`latest_revisions` and add ``row_state``.

    Existing users' rows are ``updated`` with the new flags and keep their features. New users get
    one ``inserted`` row with null features. Deleted users are removed.
    """
    changes = latest.selectExpr(
        *MEMBER_KEYS, f"struct(is_deleted, {', '.join(FLAGS)}) AS _revision"
    )
    existing = with_columns(
        null_safe_join(users, changes, MEMBER_KEYS).filter(
            "_revision.is_deleted IS NOT TRUE"
        ),
        **{flag: f"IF(_revision IS NULL, {flag}, _revision.{flag})" for flag in FLAGS},
        row_state="IF(_revision IS NULL, 'unchanged', 'updated')",
    )
    upserts = latest.filter("NOT is_deleted").select(*MEMBER_KEYS, *FLAGS)
    matched_keys = null_safe_join(
        users.select(*MEMBER_KEYS), upserts, MEMBER_KEYS, "left_semi"
    ).distinct()
    inserted = with_columns(
        null_safe_join(upserts, matched_keys, MEMBER_KEYS, "left_anti"),
        row_state="'inserted'",
    )
    return existing.drop("_revision").unionByName(inserted, allowMissingColumns=True)
