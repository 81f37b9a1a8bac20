"""Names and expressions for change-feed control columns.

A change feed carries the table's columns plus ``_change_type`` (insert, update_preimage, update_postimage,
delete), ``_commit_version`` and ``_commit_timestamp``. The ingestion connector adds ``_fivetran_synced`` (load
time) and ``_fivetran_deleted``, a soft-delete flag stored as tinyint or boolean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
SYNCED = "_fivetran_synced"
SOFT_DELETE = "_fivetran_deleted"
OPERATION = "_operation"

# The four change types of a row-level change feed.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"
CHANGE_TYPES = (INSERT, PREIMAGE, POSTIMAGE, DELETE)
# Rows that carry a key's new state: everything but the pre-image of an update.
NEW_STATE_TYPES = (INSERT, POSTIMAGE, DELETE)

FEED_CONTROL_COLUMNS = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)
CONNECTOR_COLUMNS = (SYNCED, SOFT_DELETE)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def soft_deleted(flag: str | Column = SOFT_DELETE) -> Column:
    """True when the connector flag marks the row deleted: non-zero or true. NULL counts as live."""
    return F.coalesce(_col(flag).cast("boolean"), F.lit(False))


def deleting(flag: str | Column | None = SOFT_DELETE, change_type: str | Column = CHANGE_TYPE) -> Column:
    """True for a change that removes its key: a hard delete, or (when a flag column is given) a soft delete."""
    hard = F.coalesce(_col(change_type) == F.lit(DELETE), F.lit(False))
    return hard if flag is None else hard | soft_deleted(flag)


def operation_code(flag: str | Column | None = SOFT_DELETE, change_type: str | Column = CHANGE_TYPE) -> Column:
    """One-letter bronze operation code, first match wins: flag set -> D, delete -> D, post-image -> U,
    insert -> I. A NULL flag counts as clear. Any other change type gives NULL."""
    ct = _col(change_type)
    code = F.when(soft_deleted(flag), F.lit("D")) if flag is not None else None
    branches = [(ct == F.lit(DELETE), "D"), (ct == F.lit(POSTIMAGE), "U"), (ct == F.lit(INSERT), "I")]
    for cond, value in branches:
        code = F.when(cond, F.lit(value)) if code is None else code.when(cond, F.lit(value))
    return code
