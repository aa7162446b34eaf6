"""The rebuild job publishes all layers atomically and can resume after any interruption."""

import pytest

from tests.comparison import assert_same_rows
from tests.samples import create_df, record, values, write_exports
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.plans import load, normalise, quality, star
from tillhouse.plans.rebuild import TASK_NAMES, rebuild
from tillhouse.plans.summary import record_funnel
from tillhouse.schemas import LAYER_TABLES, QUALITY_LOG
from tillhouse.sources.warehouse import Warehouse

FILES = {
    "a.csv": [
        record("I1"),
        record("I2", city="Bray", total="-21"),
        record("I3", rating="NA"),
    ],
    "b.csv": [record("I4", rating="100"), record("I5", branch="AB")],
    "c.csv": [record("I1")],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("exports"), FILES)


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory, exports) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    rebuild(warehouse, exports)
    return warehouse


def assert_same_layers(warehouse: Warehouse, expected: Warehouse) -> None:
    for table in LAYER_TABLES:
        assert_same_rows(warehouse.read(table.name), expected.read(table.name))
    assert values(warehouse.read(QUALITY_LOG.name), "check_id") == [1, 2, 3]


def fail_after_writing(monkeypatch, module, step_name: str, times: int) -> None:
    """Simulate a storage outage by making a step raise after writing on its first `times` calls."""
    original_step = getattr(module, step_name)
    failures = iter(range(times))

    def run_and_maybe_fail(*args):
        result = original_step(*args)
        if next(failures, None) is not None:
            raise OSError("made-up outage")
        return result

    monkeypatch.setattr(module, step_name, run_and_maybe_fail)


def test_funnel_accounts_for_every_record(undisturbed):
    assert values(record_funnel(undisturbed), "stage", "outcome", "record_count") == [
        ("load", "invoice_in_earlier_file", 1),
        ("load", "missing_field", 1),
        ("normalise", "rating_overflow", 1),
        ("star", "no_branch", 1),
        ("star", "published", 2),
    ]


def test_rebuild_resumes_after_any_task_and_publishes_layers_only_on_completion(
    warehouse, exports, undisturbed
):
    for task in TASK_NAMES:
        assert set(warehouse.snapshot().table_names) <= {QUALITY_LOG.name}
        assert rebuild(warehouse, exports, stop_after=task) == [task]
    assert_same_layers(warehouse, undisturbed)


def test_task_is_retried_once_and_failed_rebuild_resumes(
    warehouse, exports, undisturbed, monkeypatch
):
    fail_after_writing(monkeypatch, normalise, "write_sales", times=2)
    fail_after_writing(monkeypatch, star, "write_dimensions", times=1)
    with pytest.raises(OSError, match="made-up outage"):
        rebuild(warehouse, exports)
    assert warehouse.snapshot().table_names == []
    assert rebuild(warehouse, exports) == [
        "normalised_sales",
        "quality",
        "star_dimensions",
        "star_facts",
    ]
    assert_same_layers(warehouse, undisturbed)


def test_rebuild_keeps_quality_log_and_replaces_layers_unless_gate_fails(
    warehouse, exports, tmp_path
):
    rebuild(
        warehouse,
        write_exports(tmp_path / "old", {"old.csv": [record("OLD")]}),
        stop_on_failed_check=True,
    )
    with pytest.raises(ConstraintViolation, match="Negative Total"):
        rebuild(warehouse, exports, stop_on_failed_check=True)
    assert values(warehouse.read("fact_sales"), "invoice_id") == ["OLD"]
    rebuild(warehouse, exports)
    assert values(warehouse.read("fact_sales"), "invoice_id") == ["I1", "I2"]
    assert values(warehouse.read(QUALITY_LOG.name), "check_id") == [1, 2, 3, 4, 5, 6]


def test_rebuild_resumes_only_with_same_options(warehouse, exports):
    assert rebuild(warehouse, exports, stop_after="load") == ["load"]
    assert rebuild(warehouse, exports, stop_after="load") == []
    assert rebuild(warehouse, exports, stop_after="load", start_over=True) == ["load"]
    assert rebuild(warehouse, exports, stop_after="load", exchange_measures=True) == [
        "load"
    ]
    with pytest.raises(ValueError, match="stop_after"):
        rebuild(warehouse, exports, stop_after="lunch")


def test_stopped_rebuild_restarts_when_exports_change(warehouse, tmp_path):
    exports_dir = write_exports(tmp_path / "exports", {"a.csv": [record("I1")]})
    rebuild(warehouse, exports_dir, stop_after="load")
    write_exports(tmp_path / "exports", {"late/b.csv": [record("I2")]})
    assert rebuild(warehouse, exports_dir) == list(TASK_NAMES)
    assert values(warehouse.read("fact_sales"), "invoice_id") == ["I1", "I2"]


def test_unrelated_passing_check_does_not_satisfy_quality_gate(
    spark, warehouse, exports
):
    for _ in range(2):
        with pytest.raises(quality.QualityCheckError, match="Negative Total"):
            rebuild(warehouse, exports, stop_on_failed_check=True)
        with warehouse.draft() as txn:
            quality.require_passed(
                quality.log_checks(txn, create_df(spark, "nds_sales", []), "nds_sales")
            )
    assert warehouse.snapshot().table_names == [QUALITY_LOG.name]


def test_failed_all_or_nothing_rebuild_publishes_only_rejected_files_table(
    warehouse, exports
):
    with pytest.raises(load.ExportsRejectedError):
        rebuild(warehouse, exports, all_or_nothing=True)
    assert warehouse.snapshot().table_names == [load.REJECTED_FILES]
    assert values(warehouse.read(load.REJECTED_FILES), "file_name", "reason") == [
        ("c.csv", "invoice_in_earlier_file")
    ]


def test_writes_after_load_do_not_shuffle_valid_rows_by_invoice_id(
    warehouse, tmp_path, written_plans
):
    exports_dir = write_exports(
        tmp_path / "exports", {"a.csv": [record("I1"), record("I2")]}
    )
    rebuild(warehouse, exports_dir, stop_after="load")
    written_plans.clear()
    rebuild(warehouse, exports_dir)
    assert written_plans and "hashpartitioning(invoice_id" not in "".join(written_plans)


def test_hot_key_sampling_does_not_execute_joins(
    warehouse, tmp_path, as_if_large, sampled_plans
):
    exports_dir = write_exports(
        tmp_path / "exports", {"a.csv": [record("I1"), record("I2")]}
    )
    rebuild(warehouse, exports_dir, all_or_nothing=True)
    assert sampled_plans and "Join" not in "".join(sampled_plans)
    assert values(warehouse.read("fact_sales"), "invoice_id") == ["I1", "I2"]
