"""Test that jobs that write tables can crash at any commit and rerun without lost or duplicate rows."""

from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.plans import accounts, ingest
from tallyhouse.sources.catalog import SchemaMismatchError
from tallyhouse.sources.settlements import REJECTED_STATUSES
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_event,
    run_sql,
    stop_at_commit,
    collect_tuples,
    write_rows,
    write_tables,
)


def _commits(table_path: Path) -> list[str]:
    return sorted(marker.name for marker in (table_path / "_commits").iterdir())


def _latest_version_path(table_path: Path) -> Path:
    return table_path / f"version={_commits(table_path)[-1]}"


@pytest.mark.parametrize(
    "job, sql, stops",
    [
        (ingest.activity_ingest, ingest.VALIDATED_EVENTS_SQL, [1, 2]),
        (ingest.payment_ingest, ingest.SETTLEMENT_LEDGER_SQL, [2]),
        (ingest.daily_metrics_refresh, ingest.DAILY_METRICS_SQL, [3, 2]),
        (accounts.accounts_merge, accounts.CURRENT_ACCOUNTS_SQL, [2, 2]),
        (accounts.account_history, accounts.ACCOUNT_HISTORY_SQL, [1]),
        (accounts.format_roundtrip, accounts.EXPORTED_ACCOUNTS_SQL, [3]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reruns_after_crashes_are_idempotent(
    spark, awkward_shop, tmp_path, job, sql, stops
):
    for commit in stops:
        with stop_at_commit(commit), pytest.raises(SimulatedCrash):
            job(spark, awkward_shop, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(job(spark, awkward_shop, str(tmp_path)), awkward_shop, sql)


def test_merge_resumes_from_first_uncommitted_batch(spark, awkward_shop, tmp_path):
    with stop_at_commit(3), pytest.raises(SimulatedCrash):
        accounts.accounts_merge(spark, awkward_shop, str(tmp_path))
    commits_before_crash = _commits(tmp_path / "accounts")
    accounts.accounts_merge(spark, awkward_shop, str(tmp_path))
    commits = _commits(tmp_path / "accounts")
    assert commits[:2] == commits_before_crash
    assert [name.split("-", 3)[3][:7] for name in commits] == [
        "opening",
        "2024-01",
        "2024-02",
        "2024-03",
    ]


def test_out_of_order_update_does_not_restore_deleted_account(spark, tmp_path):
    changes = [
        (2, 1, "D", at(days=5), at(days=5)),
        (1, 1, "U", at(days=4), at(days=40), "late"),
    ]
    data_dir = write_tables(tmp_path, accounts=[(1,), (2,)], account_updates=changes)
    assert collect_tuples(
        accounts.accounts_merge(spark, data_dir).select("account_id")
    ) == [(2,)]


def test_ingest_appends_only_new_events_from_overlapping_batches(spark, tmp_path):
    events = [
        make_event(i, at(days=i), event_type="view" if i % 2 else "junk")
        for i in range(6)
    ]
    for name, batch in {"first": events[:4], "second": events[2:]}.items():
        data_dir = write_tables(tmp_path / name, activity_log=batch)
        result = ingest.activity_ingest(spark, data_dir, str(tmp_path / "work"))
    expected = [(i, "ok" if i % 2 else "bad_type") for i in range(6)]
    assert_same_rows(result.select("event_id", "status"), expected)
    partitions = _latest_version_path(tmp_path / "work" / "clean_events").glob(
        "event_date=*"
    )
    assert [path.name for path in partitions] == ["event_date=2024-01-06"]


def test_ingest_deduplicates_event_ids_per_target_table(spark, tmp_path):
    null_ts = {"event_ts": None}
    null_type = {"event_type": None}
    first = [
        make_event(1, at()),
        make_event(1, at(), device_id=None),
        make_event(2, at(), **null_ts),
    ]
    second = [
        make_event(1, at()),
        make_event(1, at(), **null_type),
        make_event(2, at()),
        make_event(2, at(), **null_type),
    ]
    for name, batch in {"first": first, "second": second}.items():
        data_dir = write_tables(
            tmp_path / name, activity_log=[*batch, make_event(None, at())] * 2
        )
        result = ingest.activity_ingest(spark, data_dir, str(tmp_path / "work"))
    valid = [(event_id, "ok", at().date()) for event_id in (1, 1, 2, None, None)]
    rejected = [(1, "bad_type", None), (2, "no_time", None)]
    assert_same_rows(
        result.select("event_id", "status", "event_date"), valid + rejected
    )


def test_ingest_handles_batches_with_no_valid_or_no_rejected_events(spark, tmp_path):
    work_dir, all_events = tmp_path / "my work", []
    invalid = [make_event(i, at(), event_ts=None) for i in (1, 2)]
    for run, batch in enumerate([[], invalid[:1], [make_event(3, at())], invalid, []]):
        data_dir = write_tables(tmp_path / f"run-{run}", activity_log=batch)
        result = ingest.activity_ingest(spark, data_dir, str(work_dir))
        all_events += batch
        full_data_dir = write_tables(tmp_path / f"whole-{run}", activity_log=all_events)
        assert_matches_sql(result, full_data_dir, ingest.VALIDATED_EVENTS_SQL)
    assert sorted(entry.name for entry in work_dir.iterdir()) == [
        "bad_events",
        "clean_events",
    ]
    assert "status" not in spark.read.parquet(str(work_dir / "clean_events")).columns
    assert "event_date" not in spark.read.parquet(str(work_dir / "bad_events")).columns


def test_ingest_rejects_input_with_missing_column(spark, tmp_path):
    write_rows(tmp_path / "activity_log.parquet", [(1,)], "event_id bigint")
    with pytest.raises(SchemaMismatchError, match="received_ts"):
        ingest.activity_ingest(spark, str(tmp_path))


def test_payments_and_rejected_lines_are_written_to_separate_tables(
    spark, awkward_shop, tmp_path
):
    ingest.payment_ingest(spark, awkward_shop, str(tmp_path))
    ledger_sql = ingest.SETTLEMENT_LEDGER_SQL
    expected = {
        "payments": f"SELECT * EXCLUDE (status) FROM ({ledger_sql}) WHERE status = 'ok'",
        "bad_lines": f"""
            SELECT line_id, file_name, raw_line, status
            FROM ({ledger_sql}) JOIN payment_lines USING (line_id) WHERE status IN {REJECTED_STATUSES}
        """,
    }
    for name, sql in expected.items():
        stored = spark.read.parquet(str(_latest_version_path(tmp_path / name)))
        assert_same_rows(stored, collect_tuples(run_sql(awkward_shop, sql)))


def test_refresh_rewrites_only_affected_partitions_and_reloads_updated_month(
    spark, tmp_path
):
    work_dir = tmp_path / "work"
    january = [
        make_event(1, at(days=1)),
        make_event(2, at(days=30), amount=Decimal("1.50")),
    ]
    late = make_event(3, at(days=32), event_ts=at(days=30), amount=Decimal("2.00"))
    for run, batch in enumerate(
        [january, [*january, late], [*january, late, make_event(4, at(days=33))]]
    ):
        data_dir = write_tables(tmp_path / f"run-{run}", activity_log=batch)
        summary = ingest.daily_metrics_refresh(spark, data_dir, str(work_dir))
        assert_matches_sql(summary, data_dir, ingest.DAILY_METRICS_SQL)
        assert len(_commits(work_dir / "daily_metrics")) == run + 1
    partitions = sorted(
        path.name
        for path in _latest_version_path(work_dir / "daily_metrics").glob(
            "event_date=*"
        )
    )
    assert partitions == ["event_date=2024-01-31", "event_date=2024-02-03"]


def test_merge_applies_new_batch_with_same_row_count(spark, tmp_path):
    for account in (1, 2):
        deletion = (account, account, "D", at(days=account), at(days=account))
        tables = {"accounts": [(1,), (2,), (3,)], "account_updates": [deletion]}
        data_dir = write_tables(tmp_path / f"run-{account}", **tables)
        result = accounts.accounts_merge(spark, data_dir, str(tmp_path / "work"))
    assert collect_tuples(result.select("account_id")) == [(3,)]


def test_refresh_merges_same_size_partial_and_overlapping_batches(spark, tmp_path):
    events = [
        make_event(i, at(days=i), event_ts=at(days=i % 2), account_id=i % 3)
        for i in range(6)
    ]
    for run, batch in enumerate([events[:2], events[2:4], events[4:5], events[3:]]):
        data_dir = write_tables(tmp_path / f"run-{run}", activity_log=batch)
        summary = ingest.daily_metrics_refresh(spark, data_dir, str(tmp_path / "work"))
    full_data_dir = write_tables(tmp_path / "whole", activity_log=events)
    assert_matches_sql(summary, full_data_dir, ingest.DAILY_METRICS_SQL)


def test_direct_reads_return_only_latest_export(spark, tmp_path):
    for run, rows in enumerate(
        [[(1, at(days=-400)), (2, at())], [(2, at()), (3, at())]]
    ):
        data_dir = write_tables(tmp_path / f"run-{run}", accounts=rows)
        accounts.format_roundtrip(spark, data_dir, str(tmp_path / "work"))
    for fmt in ("parquet", "orc", "csv", "json"):
        export_dir = tmp_path / "work" / f"accounts_{fmt}"
        df = (
            spark.read.format(fmt)
            .options(header=True, inferSchema=True)
            .load(str(export_dir))
        )
        assert_same_rows(df.select("account_id"), [(2,), (3,)])
        assert [entry.name for entry in export_dir.glob("*=*")] == ["created_year=2024"]
