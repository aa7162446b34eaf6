"""Full warehouse rebuild, from a directory of CSV exports to a published star schema.

Tasks run sequentially. Each one checkpoints its progress in the same transaction that writes its tables,
so an interrupted rebuild can resume after the last completed task. The new tables are not visible until
the final task commits, when all three layers are replaced atomically. The exception is the quality log,
which is appended to immediately and never overwritten.
"""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.plans import load, normalise, quality, star
from tillhouse.schemas import NDS_SALES, NORMALISED, QUALITY_LOG, STAGING
from tillhouse.sources.exports import hash_export_listing
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.tables import LayerTables
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse

logger = logging.getLogger(__name__)

_PROGRESS = "unfinished_rebuild"
_QUALITY_COUNTS = "quality_counts_of_rebuild"


class RebuildRequest(NamedTuple):
    """The inputs and options of a rebuild. A rebuild resumes only if the options and files are unchanged."""

    exports: str
    listing: str
    exchange_measures: bool
    all_or_nothing: bool


class Task(NamedTuple):
    """A rebuild step and its maximum number of retries."""

    name: str
    run: Callable[[Transaction, RebuildRequest], None]
    retries: int = 0


def _load(draft: Transaction, request: RebuildRequest) -> None:
    load.load_exports(draft, request.exports, request.all_or_nothing)


def _build_normalised_dimensions(draft: Transaction, request: RebuildRequest) -> None:
    normalise.write_dimensions(draft, _read_staging(draft, request))


def _build_normalised_sales(draft: Transaction, request: RebuildRequest) -> None:
    draft.notes[_QUALITY_COUNTS] = normalise.write_sales(
        draft, _read_staging(draft, request)
    )


def _log_quality_checks(draft: Transaction, _: RebuildRequest) -> None:
    quality.log_counts(draft, draft.notes[_QUALITY_COUNTS], NDS_SALES.name)


def _build_star_dimensions(draft: Transaction, _: RebuildRequest) -> None:
    star.write_dimensions(draft, LayerTables(draft, NORMALISED))


def _build_star_facts(draft: Transaction, _: RebuildRequest) -> None:
    star.write_facts(draft, draft.read(NDS_SALES.name), is_keyed=True)


def _read_staging(draft: Transaction, request: RebuildRequest) -> DataFrame:
    staging = draft.read(STAGING.name)
    return normalise.swap_measures(staging) if request.exchange_measures else staging


TASKS = (
    Task("load", _load),
    Task("normalised_dimensions", _build_normalised_dimensions, retries=1),
    Task("normalised_sales", _build_normalised_sales, retries=1),
    Task("quality", _log_quality_checks),
    Task("star_dimensions", _build_star_dimensions, retries=1),
    Task("star_facts", _build_star_facts, retries=1),
)
TASK_NAMES = tuple(task.name for task in TASKS)


def rebuild(
    warehouse: Warehouse,
    exports_dir: str,
    *,
    exchange_measures: bool = False,
    all_or_nothing: bool = False,
    stop_on_failed_check: bool = False,
    stop_after: str | None = None,
    start_over: bool = False,
) -> list[str]:
    """Rebuild all layers from the exports, or resume an interrupted rebuild. Return the names of the tasks run.

    Args:
        exchange_measures: swap the income and margin columns, as the legacy load did.
        all_or_nothing: raise ExportsRejectedError if any file is rejected, record those files and keep the old layers.
        stop_on_failed_check: raise QualityCheckError if this rebuild logs a FAIL, and keep the old layers.
        stop_after: pause after the named task completes; a later call resumes from there.
        start_over: discard an interrupted rebuild's checkpoint. This is automatic if the exports have changed.
    """
    if stop_after is not None and stop_after not in TASK_NAMES:
        raise ValueError(f"stop_after must be one of {TASK_NAMES}, not {stop_after!r}")
    request = RebuildRequest(
        str(exports_dir),
        hash_export_listing(warehouse.spark, str(exports_dir)),
        exchange_measures,
        all_or_nothing,
    )
    checkpoint = warehouse.snapshot().notes.get(_PROGRESS)
    should_resume = (
        checkpoint is not None
        and tuple(checkpoint["request"]) == request
        and not start_over
    )
    completed_tasks = checkpoint["finished"] if should_resume else []

    executed_tasks = []
    for task in TASKS:
        if task.name not in completed_tasks:
            _run_with_retries(warehouse, task, request)
            executed_tasks.append(task.name)
        if (
            task.name == "quality"
            and stop_on_failed_check
            and (failures := failed_checks(warehouse.snapshot()))
        ):
            raise quality.QualityCheckError(failures)
        if task.name == stop_after:
            break
    return executed_tasks


def failed_checks(snapshot: Snapshot) -> dict[str, int]:
    """Return the failed checks for the latest rebuild's normalised sales, ignoring other quality log entries."""
    return quality.failed_checks(snapshot.notes[_QUALITY_COUNTS])


def _run_with_retries(
    warehouse: Warehouse, task: Task, request: RebuildRequest
) -> None:
    for _ in range(task.retries):
        try:
            return _run_task(warehouse, task, request)
        except Exception:
            logger.warning(
                "task %s failed and is tried again", task.name, exc_info=True
            )
    return _run_task(warehouse, task, request)


def _run_task(warehouse: Warehouse, task: Task, request: RebuildRequest) -> None:
    """Run one task on the unpublished tables from earlier tasks and commit its progress."""
    with scratch_scope(), load.refusals_on_record(
        warehouse
    ), warehouse.draft() as draft:
        if task is not TASKS[0]:
            draft.take_up()
        task.run(draft, request)
        if task is TASKS[-1]:
            del draft.notes[_PROGRESS]
        else:
            draft.hold_back(QUALITY_LOG.name)
            draft.notes[_PROGRESS] = {
                "request": request,
                "finished": TASK_NAMES[: TASKS.index(task) + 1],
            }
    logger.info("task %s has finished", task.name)
