"""Replace a live relation with a staged one.

Parquet tables have no transactions, so a swap takes three steps: rename the live relation to a
backup, rename the staged relation to the live name, and drop the backup. Readers may not find the
relation between the renames, but a failure at any point leaves a complete one to recover from.
"""

from __future__ import annotations

from tablewright.errors import RelationError
from tablewright.relations import RelationMetadata, Relation

BACKUP_SUFFIX = "__backup"


def swap_in(staged: Relation, live: Relation) -> None:
    """Replace ``live``, if it exists, with ``staged``. If interrupted, call again to finish."""
    was_interrupted = recover_interrupted_swap(live)
    staged_metadata = staged.describe()
    if staged_metadata:
        execute_swap(staged, staged_metadata, live, live.describe())
    elif not was_interrupted:
        raise RelationError(f"{staged} does not exist")


def execute_swap(
    staged: Relation,
    staged_metadata: RelationMetadata,
    live: Relation,
    live_metadata: RelationMetadata | None,
) -> None:
    """Run the swap. The caller must first recover ``live`` and fetch both relations' metadata."""
    backup = live.sibling(BACKUP_SUFFIX)
    try:
        if live_metadata:
            live.rename(backup, live_metadata)
        staged.rename(live, staged_metadata)
    except Exception:
        recover_interrupted_swap(live)
        raise
    if live_metadata:
        backup.drop(live_metadata.kind)


def recover_interrupted_swap(live: Relation) -> bool:
    """Roll back a partial swap, or drop the leftover backup of an otherwise complete one.

    Returns whether an interrupted swap was found.
    """
    backup = live.sibling(BACKUP_SUFFIX)
    backup_metadata = backup.describe()
    if backup_metadata is None:
        return False
    if live.exists():
        live.find_partitions()
        backup.find_partitions(backup_metadata)
        backup.drop()
    else:
        backup.rename(live, backup_metadata)
    return True
