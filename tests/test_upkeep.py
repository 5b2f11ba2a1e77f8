import pytest

from cabledger.operators.cleaning import clean
from cabledger.plans import predictions, transform, upkeep
from cabledger.plans.runs import recorded_run
from cabledger.schema import MONTH
from cabledger.sources.table import Table
from tests.support.storage import SimulatedCrash, get_data_file_mtimes, crash_at_call
from tests.support.trips import clean_rows, raw_rows, make_trip, values


def test_only_outdated_months_are_repaired(spark, warehouse):
    def make_duplicate_pair(month, **overrides):
        return [make_trip(source_month=month, **overrides)] * 2

    # February's row counts match, and its mismatched rows are duplicate pairs.
    raw_trips = [
        *make_duplicate_pair("2023-01"),
        *make_duplicate_pair("2023-02", extra=None),
        *make_duplicate_pair("2023-03"),
    ]
    clean_trips = [
        *make_duplicate_pair("2023-01"),
        *make_duplicate_pair("2023-02", mta_tax=None),
        *make_duplicate_pair("2023-04"),
    ]
    warehouse.raw.replace(raw_rows(spark, raw_trips))
    warehouse.clean.replace(clean_rows(spark, clean_trips))
    january_mtimes = get_data_file_mtimes(f"{warehouse.clean.path}/{MONTH}=2023-01")
    assert values(upkeep.check_clean_table(warehouse), "*") == [
        ("2023-01", 2, 2, "current"),
        ("2023-02", 2, 2, "stale"),
        ("2023-03", 2, 0, "missing"),
        ("2023-04", 0, 2, "surplus"),
    ]

    with recorded_run(warehouse, "test") as run:
        assert upkeep.repair_clean_table(run) == ["2023-02", "2023-03", "2023-04"]
        assert upkeep.repair_clean_table(run) == []
    assert values(warehouse.clean.read(), "*") == values(
        clean(warehouse.raw.read()), "*"
    )
    assert (
        get_data_file_mtimes(f"{warehouse.clean.path}/{MONTH}=2023-01")
        == january_mtimes
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_compaction_preserves_rows_and_skips_compact_partitions(
    spark, warehouse, monkeypatch, stopped
):
    table = warehouse.raw
    table.append(
        raw_rows(spark, [make_trip(origin=n % 7) for n in range(40)]).repartition(5)
    )
    table.append(raw_rows(spark, [make_trip(source_month="2023-02")]))
    rows_before = values(table.read(), "*")
    february_mtimes = get_data_file_mtimes(f"{table.path}/{MONTH}=2023-02")
    if stopped:
        crash_at_call(monkeypatch, Table, "replace_partitions", 1)
        with pytest.raises(SimulatedCrash):
            upkeep.compact(table)

    assert upkeep.compact(table) == ([] if stopped else ["2023-01"])
    assert values(table.read(), "*") == rows_before
    assert len(get_data_file_mtimes(f"{table.path}/{MONTH}=2023-01")) == 1
    assert get_data_file_mtimes(f"{table.path}/{MONTH}=2023-02") == february_mtimes


@pytest.mark.parametrize(
    ("table_name", "rebuild"),
    [
        ("clean", transform.rebuild_clean_table),
        ("clean", upkeep.repair_clean_table),
        (
            "rejected_trips",
            lambda run: transform.store_rejected_trips(
                run.warehouse, run.warehouse.raw.read()
            ),
        ),
    ],
)
def test_interrupted_compaction_does_not_revert_later_rebuild(
    spark, warehouse, monkeypatch, table_name, rebuild
):
    table = getattr(warehouse, table_name)
    table.append(clean_rows(spark, [make_trip(vendorid=1)] * 40).repartition(5))
    crash_at_call(monkeypatch, Table, "replace_partitions", 1)
    with pytest.raises(SimulatedCrash):
        upkeep.compact(table)

    warehouse.raw.replace(
        raw_rows(spark, [make_trip(vendorid=2), make_trip(vendorid=2, fare_amount=0.0)])
    )
    with recorded_run(warehouse, "test") as run:
        rebuild(run)
    upkeep.compact(table)
    assert values(table.read(), "vendorid") == [2]


def test_compaction_limits_file_count_by_target_size(spark, warehouse):
    table = warehouse.raw
    partition_dir = f"{warehouse.raw.path}/{MONTH}=2023-01"
    table.append(raw_rows(spark, [make_trip(source_month="2023-02")]))
    table.replace(
        raw_rows(spark, [make_trip(origin=n) for n in range(40)]).repartition(4)
    )
    _, partition_bytes = table.files.usage(partition_dir)
    assert upkeep.compact(table, target_bytes=partition_bytes // 4) == []
    assert upkeep.compact(table, target_bytes=partition_bytes // 3 + 1) == ["2023-01"]
    assert len(get_data_file_mtimes(partition_dir)) <= 3
    assert values(table.read(), "pulocationid") == list(range(40))


def test_scoring_uses_latest_successfully_trained_model(spark, warehouse):
    slow_trip = make_trip("08:00", "09:00", source_month="2023-02")
    warehouse.clean.replace(
        clean_rows(spark, [make_trip("08:00", "08:10")] * 3 + [slow_trip])
    )

    def train(before_month):
        with recorded_run(warehouse, "test") as run:
            predictions.train(run, "duration", before_month)

    def score():
        table = predictions.score(warehouse, "duration", "2023-02")
        return values(table.read(), "model_version", "predicted_minutes")

    train("2023-02")
    with pytest.raises(ValueError, match="no trips"):
        train("2023-01")
    assert score() == [(1, pytest.approx(10))]
    train(None)
    ((version, minutes),) = score()
    assert version == 3 and 10 < minutes < 60
