"""Test that erasure removes a closed account's data from every file, even when interrupted."""

from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.erasure import (
    AUDIT_SCHEMA,
    ROW_ID_COLUMNS,
    ROWS_AFTER_ERASURE_SQL,
    IncompleteErasureError,
    account_erasure,
)
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_event,
    rows_scanned,
    stop_at_commit,
    write_tables,
)

CLOSED, OWN_DEVICE = 424242, 535353


@pytest.fixture
def shop(tmp_path):
    """Write synthetic tables with one closed account. Device 1 is shared between accounts."""
    pii_fields = {"account_id": CLOSED, "device_id": OWN_DEVICE, "props": "forget me"}
    return write_tables(
        tmp_path / "shop",
        accounts=[
            (CLOSED, None, "forget me"),
            (1, None, None, None, None, None, CLOSED),
        ],
        account_updates=[(1, CLOSED, "D", at(), at())],
        account_mirror=[(CLOSED, "forget me"), (None,)],
        activity_log=[
            make_event(1, at(), **pii_fields),
            make_event(2, at(), **pii_fields, event_type="purchase", amount=Decimal(5)),
            make_event(3, at(), **pii_fields | {"account_id": None}),
            make_event(4, at(), account_id=CLOSED),
            make_event(5, at(), account_id=None),
            make_event(6, at()),
        ],
    )


def _assert_no_erased_values(work_dir) -> None:
    file_contents = str(
        [pq.read_table(file).to_pylist() for file in work_dir.rglob("part-*.parquet")]
    )
    assert not any(
        str(value) in file_contents for value in (CLOSED, OWN_DEVICE, "forget me")
    )


def test_interrupted_erasure_resumes_and_writes_audit_record(spark, shop, tmp_path):
    work_dir = tmp_path / "work"
    with stop_at_commit(3), pytest.raises(SimulatedCrash):
        account_erasure(spark, shop, str(work_dir))
    _assert_no_erased_values(work_dir)

    events_df = account_erasure(spark, shop, str(work_dir)).where(
        "table_name = 'activity_log'"
    )
    _assert_no_erased_values(work_dir)
    assert_same_rows(
        events_df.select("row_id", "amount"), [(2, Decimal(5)), (5, None), (6, None)]
    )
    assert_same_rows(
        spark.read.parquet(str(work_dir / "erasure_record")).drop("version"),
        [
            ("accounts", 1, 1),
            ("account_updates", 1, 0),
            ("account_mirror", 1, 0),
            ("activity_log", 3, 1),
        ],
    )

    files_before = set(work_dir.rglob("*"))
    account_erasure(spark, shop, str(work_dir))
    assert set(work_dir.rglob("*")) == files_before

    (work_dir / "unerased-by-a-killed-run").mkdir()
    with pytest.raises(IncompleteErasureError, match="killed-run"):
        account_erasure(spark, shop, str(work_dir))


def _assert_audit_recorded(spark, work_dir, **counts: tuple[int, int]) -> None:
    audit_table = Table(
        spark, str(work_dir / "erasure_record"), StructType.fromDDL(AUDIT_SCHEMA)
    )
    assert_same_rows(
        audit_table.read(),
        [(name, *counts.get(name, (0, 0))) for name in ROW_ID_COLUMNS],
    )
    assert audit_table.n_writes() == 1


@pytest.mark.parametrize("stop", [None, 5])
def test_duplicates_and_nulls_are_counted_consistently_after_crash(
    spark, either_scale, tmp_path, stop
):
    events = [
        make_event(1, at(), account_id=CLOSED, device_id=OWN_DEVICE, event_type=None),
        make_event(
            2, at(), account_id=None, device_id=OWN_DEVICE, event_type="purchase"
        ),
        make_event(3, at(), account_id=CLOSED, device_id=None),
        make_event(4, at(), account_id=None, device_id=None),
    ]
    shop = write_tables(
        tmp_path / "shop",
        accounts=[{"account_id": n, "referred_by": CLOSED} for n in (1, 1, CLOSED)],
        account_updates=[(1, CLOSED, "D", at(), at()), (2, None, "D", at(), at())] * 2,
        account_mirror=[(CLOSED,), (None,)] * 3,
        activity_log=events * 2,
    )
    work_dir = tmp_path / "work"
    if stop:
        with stop_at_commit(stop), pytest.raises(SimulatedCrash):
            account_erasure(spark, shop, str(work_dir))
    assert_matches_sql(
        account_erasure(spark, shop, str(work_dir)), shop, ROWS_AFTER_ERASURE_SQL
    )
    _assert_audit_recorded(
        spark,
        work_dir,
        accounts=(1, 2),
        account_updates=(2, 0),
        account_mirror=(3, 0),
        activity_log=(4, 2),
    )


@pytest.mark.parametrize("mirror", [[], [(None,)]])
def test_erasure_of_empty_tables_writes_audit_record_once(
    spark, either_scale, tmp_path, mirror
):
    tables = {name: [] for name in ROW_ID_COLUMNS} | {"account_mirror": mirror}
    shop = write_tables(tmp_path / "shop", **tables)
    work_dir = tmp_path / "work"
    for _ in range(2):
        assert account_erasure(spark, shop, str(work_dir)).count() == len(mirror)
        _assert_audit_recorded(spark, work_dir)


def _measure_read_amplification(spark, data_dir: str, work_dir) -> float:
    """Run an erasure and return the ratio of rows scanned to input rows."""
    with rows_scanned(spark) as get_rows_scanned:
        account_erasure(spark, data_dir, str(work_dir))
    return get_rows_scanned() / sum(
        read_table(spark, data_dir, name).count() for name in ROW_ID_COLUMNS
    )


def test_naming_and_counting_require_no_extra_scans(spark, sample_shop, tmp_path):
    """Expect three scans: one to copy, one to find closed accounts and devices, one to erase."""
    assert _measure_read_amplification(spark, sample_shop, tmp_path) < 3.1


def test_completed_erasure_is_detected_in_one_scan(spark, sample_shop, tmp_path):
    account_erasure(spark, sample_shop, str(tmp_path))
    assert _measure_read_amplification(spark, sample_shop, tmp_path) == 1


def test_hot_key_detection_does_not_recompute_shuffles(
    spark, at_scale, shop, tmp_path, capsys
):
    with patch.object(HotKeys, "find", wraps=HotKeys.find) as find_spy:
        account_erasure(spark, shop, str(tmp_path / "work"))
    for call in find_spy.call_args_list:
        call.args[0].explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and "Exchange" not in plans
    _assert_no_erased_values(tmp_path / "work")
