"""Stage and swap a job's entire output so that readers never see partial results."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from gainsmith.sources.folders import Folder


def generate_run_id() -> str:
    """Generate a unique run ID that sorts chronologically, for use as a folder name."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def get_current_release(spark: SparkSession, output: str) -> Folder:
    """Return the folder containing the latest successful run's tables.

    This is normally ``output/current``. If a run was killed just after archiving that folder,
    fall back to the latest release under ``output/history`` until the next run succeeds.
    """
    current = Folder(spark, output) / "current"
    history = Folder(spark, output) / "history"
    if not current.exists() and (archived_run_ids := history.complete_children()):
        return history / archived_run_ids[-1]
    return current


@contextmanager
def new_release(spark: SparkSession, output: str) -> Iterator[Folder]:
    """Yield a staging folder and promote it to ``output/current`` if the block succeeds.

    A failed run leaves the current release unchanged. Replaced releases are archived under
    ``output/history`` because previously published tax figures must remain auditable.
    """
    run_id = generate_run_id()
    staging = Folder(spark, output) / "_drafts" / run_id
    staging.create()
    yield staging
    staging.mark_complete()

    current = Folder(spark, output) / "current"
    archive = Folder(spark, output) / "history" / run_id
    has_previous_release = current.exists()
    if has_previous_release:
        current.move_to(archive)
    try:
        staging.move_to(current)
    except BaseException:
        if has_previous_release and not current.exists():
            archive.move_to(current)
        raise
