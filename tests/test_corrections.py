import pytest

from cabledger.operators.cleaning import clean
from cabledger.plans import corrections
from cabledger.plans.runs import recorded_run
from cabledger.schema import MONTH
from cabledger.sources.table import Table
from tests.support.storage import SimulatedCrash, get_data_file_mtimes, crash_at_call
from tests.support.trips import make_monthly_file, raw_rows, make_trip, values


@pytest.fixture
def loaded(spark, warehouse):
    """Seed January with tips of 1 (duplicated, null vendor) and 2, and February with a copy of the first trip."""
    first_trip = make_trip("08:00", vendorid=None, tip_amount=1.0)
    second_trip = make_trip("09:00", tip_amount=2.0)
    raw_df = raw_rows(
        spark, [first_trip, first_trip, second_trip, first_trip | {MONTH: "2023-02"}]
    )
    warehouse.raw.replace(raw_df)
    warehouse.clean.replace(clean(raw_df))
    return warehouse


@pytest.fixture
def reissue(tmp_path):
    """Return a January file with a new trip and two versions of the first trip (the higher total has tip 4)."""
    rows = [
        make_trip("08:00", vendorid=None, tip_amount=3.0),
        make_trip("08:00", vendorid=None, tip_amount=4.0, total_amount=20.3),
        make_trip("10:00", tip_amount=5.0),
    ]
    return make_monthly_file(tmp_path, "2023-01", rows)


def apply_correction(correction, warehouse, monthly_file):
    with recorded_run(warehouse, "test") as run:
        correction(run, monthly_file)


def get_january_tips(warehouse):
    raw_df, clean_df = (
        table.read_partitions("2023-01") for table in (warehouse.raw, warehouse.clean)
    )
    assert values(raw_df, "tip_amount") == values(clean_df, "tip_amount")
    return values(raw_df, "tip_amount")


def get_february_files(warehouse):
    tables = (warehouse.raw, warehouse.clean)
    return [get_data_file_mtimes(f"{table.path}/{MONTH}=2023-02") for table in tables]


CORRECTIONS = [
    (corrections.replace_month, [3.0, 4.0, 5.0]),
    (corrections.merge_month, [2.0, 4.0, 5.0]),
]


@pytest.mark.parametrize(("correction", "tips"), CORRECTIONS)
def test_correction_is_idempotent_and_preserves_other_partitions(
    loaded, reissue, correction, tips
):
    february_mtimes = get_february_files(loaded)
    for _ in range(2):
        apply_correction(correction, loaded, reissue)
        assert get_january_tips(loaded) == tips
    assert get_february_files(loaded) == february_mtimes


@pytest.mark.parametrize("write", [1, 2])
@pytest.mark.parametrize(("correction", "tips"), CORRECTIONS)
def test_rerun_completes_correction_after_crash(
    loaded, reissue, monkeypatch, correction, tips, write
):
    crash_at_call(monkeypatch, Table, "replace_partitions", write)
    with pytest.raises(SimulatedCrash):
        apply_correction(correction, loaded, reissue)
    apply_correction(correction, loaded, reissue)
    assert get_january_tips(loaded) == tips


def test_empty_reissue_is_noop_on_merge_and_clears_month_on_replace(loaded, tmp_path):
    empty_file = make_monthly_file(tmp_path, "2023-01", [])
    apply_correction(corrections.merge_month, loaded, empty_file)
    assert get_january_tips(loaded) == [1.0, 1.0, 2.0]
    apply_correction(corrections.replace_month, loaded, empty_file)
    assert get_january_tips(loaded) == []


def test_preview_does_not_modify_tables(loaded, reissue):
    changes = values(corrections.preview_reissue(loaded, reissue), "change")
    assert changes == ["added"] * 3 + ["removed"] * 2
    assert get_january_tips(loaded) == [1.0, 1.0, 2.0]
