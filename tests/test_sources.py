from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.sources import tables
from tallyhouse.sources.catalog import SchemaMismatchError, read_table
from tallyhouse.sources.formats import CSV, EXPORT_FORMATS, JSON
from tallyhouse.sources.scratch import (
    materialize_with_metrics,
    get_shared_folder,
    short_lived_table,
)
from tallyhouse.sources.settlements import FIELDS, parse_settlement_lines
from tallyhouse.sources.tables import (
    AppendTable,
    KeyedTable,
    PartitionedTable,
    Table,
    export,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    rows_scanned,
    collect_tuples,
    write_rows,
)


def pairs(spark, *rows):
    return create_df(spark, list(rows), "key string, value int")


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    write_rows(
        tmp_path / "categories.parquet", [(1, 2)], "category_id bigint, parent_id int"
    )
    with pytest.raises(
        SchemaMismatchError, match="parent_id .* is int; category_name .* is missing"
    ):
        read_table(spark, str(tmp_path), "categories", verify=True)


def test_scratch_tables_are_written_to_shared_folder(spark):
    df, metrics = materialize_with_metrics(spark.range(5), "numbers", total=F.sum("id"))
    assert metrics == {"total": 10}
    assert get_shared_folder(spark) in df.inputFiles()[0]


def test_shared_folder_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=None
    )
    assert get_shared_folder(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_checkpoint_dir_is_required_except_in_local_mode(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    if master == "local[2]":
        assert Path(get_shared_folder(session)).is_dir()
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(session)


def test_table_replaces_appends_and_skips_committed_loads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), pairs(spark).schema)
    assert table.read().count() == 0
    table.append(pairs(spark, ("old", 0)), "first")
    snapshot_df = table.read()
    table.replace(pairs(spark, ("a", 1)), "2024-01")
    table.append(pairs(spark, ("b", 2)), "2024-02")
    table.append(pairs(spark, ("b", 2)), "2024-02")

    assert table.loads() == ["first", "2024-01", "2024-02"]
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert_same_rows(snapshot_df, [("old", 0)])
    assert [folder.endswith("first") for folder in table.obsolete_folders()] == [True]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), pairs(spark).schema)
    table.replace(pairs(spark, ("a", 1)))
    failing_col = when(col("id") < 3, 0).otherwise(raise_error(lit("stopped")))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        table.replace(
            spark.range(4).select(lit("b").alias("key"), failing_col.alias("value")),
            "next",
        )
    assert_same_rows(table.read(), [("a", 1)])

    table.replace(pairs(spark, ("b", 2)), "next")
    assert_same_rows(table.read(), [("b", 2)])


def test_commit_listing_ignores_checksum_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), pairs(spark).schema)
    table.replace(pairs(spark, ("a", 1)), "only")
    (marker,) = (tmp_path / "_commits").glob("0*")
    marker.with_name(f".{marker.name}.crc").touch()
    assert table.loads() == ["only"]


def test_rejects_path_traversal_in_load_name(spark, tmp_path):
    with pytest.raises(ValueError, match="load name"):
        Table(spark, str(tmp_path), pairs(spark).schema).replace(
            pairs(spark), "../elsewhere"
        )


def test_partitioned_table_replaces_only_the_partitions_written(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), pairs(spark).schema, ["key"])
    table.replace_partitions(pairs(spark, ("a", 1), ("a", 2), ("b/c", 3), (None, 4)))
    table.replace_partitions(pairs(spark, ("a", 5), (None, 6), ("d", 7)))
    assert_same_rows(table.read(), [("a", 5), ("b/c", 3), (None, 6), ("d", 7)])


def test_keyed_table_upserts_and_respects_max_versions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), pairs(spark).schema, ["key"], max_versions=2
    )
    expected = {}
    for changes in [
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {None: 4},
        {"b": 5},
        {"c": 6},
    ]:
        table.upsert(pairs(spark, *changes.items()))
        expected |= changes
        assert_same_rows(table.read(), list(expected.items()))
        assert len(table.live_folders()) <= 2


def test_keyed_table_with_ordering_column_ignores_stale_rows(spark, tmp_path):
    schema = pairs(spark).schema
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["value"], max_versions=2)
    for value, expected in [(None, None), (5, 5), (3, 5), (None, 5), (6, 6)]:
        table.upsert(pairs(spark, ("a", value)))
        assert_same_rows(table.read(), [("a", expected)])


def test_keyed_table_compacts_and_deletes_its_own_obsolete_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "REWRITES_OF_GRACE", 1)
    previous_writer = KeyedTable(spark, str(tmp_path), pairs(spark).schema, ["key"])
    previous_writer.upsert(pairs(spark, ("first", 0)))
    (preexisting_folder,) = previous_writer.live_folders()
    table = KeyedTable(
        spark, str(tmp_path), pairs(spark).schema, ["key"], max_versions=3
    )
    for n in range(14):
        table.upsert(pairs(spark, (str(n % 5), n)))
    expected = [("first", 0), *[(str(n % 5), n) for n in range(9, 14)]]
    assert_same_rows(previous_writer.read(), expected)
    assert len(list(tmp_path.glob("_commits/*base*"))) <= 2
    assert (
        preexisting_folder in table.obsolete_folders()
        and len(table.obsolete_folders()) <= 4
    )


def test_key_lookup_avoids_full_table_scan(spark, tmp_path):
    initial_df = spark.range(0, 50_000, numPartitions=2).withColumn(
        "value", col("id") * 2
    )
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["id"])
    table.upsert(initial_df)
    table.upsert(
        create_df(spark, [(7, 0), (None, 1), (8, 2)], "id bigint, value bigint")
    )
    with rows_scanned(spark) as get_rows_scanned:
        matched_df = table.look_up(
            create_df(spark, [(7,), (40_000,), (None,), (-1,)], "id bigint")
        )
        assert_same_rows(matched_df, [(7, 0), (40_000, 80_000), (None, 1)])
    assert get_rows_scanned() < 3 * tables.KEYED_ROWS_PER_PAGE
    assert table.look_up(spark.range(5000)).count() == 5000


def test_writer_caches_commit_listing(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), pairs(spark).schema)
    table.append(pairs(spark, ("a", 1)), "first")
    monkeypatch.delattr(tables, "list_names")
    table.append(pairs(spark, ("b", 2)), "second")
    assert table.has_load("first") and table.read().count() == 2


def test_short_lived_table_is_deleted_on_context_exit(spark):
    with short_lived_table(spark.range(5), "numbers") as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.exists()


def test_short_lived_table_commits_partitions_only_on_success(spark, tmp_path):
    df = pairs(spark, ("a", 1), ("b", None), (None, 2))
    table = AppendTable(spark, str(tmp_path / "kept"), df.schema, ["key"])
    options = {"parent": str(tmp_path), "keep_in": table}
    with pytest.raises(SimulatedCrash), short_lived_table(
        df, "pairs", ["key"], **options
    ):
        raise SimulatedCrash
    assert table.n_writes() == 0

    with short_lived_table(df, "pairs", ["key"], **options) as staged_df:
        assert staged_df.count() == 3
    assert_same_rows(table.read(), [("a", 1), ("b", None)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["kept"]


EXPORT_SCHEMA = "id int, first string, time timestamp_ntz, last string, part int"


def _assert_round_trip(spark, folder, file_format, rows):
    df = create_df(spark, rows, EXPORT_SCHEMA).coalesce(1)
    assert_same_rows(export(df, str(folder), "rows", file_format, ["part"]), rows)


def test_export_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "rows").mkdir()
    with pytest.raises(FileExistsError):
        export(pairs(spark), str(tmp_path), "rows", JSON)


@pytest.mark.parametrize(
    "file_format", EXPORT_FORMATS, ids=lambda file_format: file_format.name
)
def test_edge_case_values_round_trip_in_all_formats(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        " a ",
        "NULL",
        "null",
        "\\N",
        '"',
        '""',
        '"a"',
        ",",
        "\\",
        '\\"',
        "#a",
    ]
    texts += [
        "\n",
        "\r",
        "\r\n",
        "a\n\nb\n",
        "\t",
        "\0",
        "\ufeff",
        " ",
        "🌿",
        "x" * 100_000,
    ]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
    ]
    rows = [
        (i, text, timestamps[i % 4], text, [None, 1][i % 2])
        for i, text in enumerate(texts)
    ]
    _assert_round_trip(spark, tmp_path, file_format, rows)


EDGE_CASE_TEXT = st.none() | st.text(' ,"\\\n\r\t#aN', max_size=6) | st.text(max_size=6)


@pytest.mark.parametrize(
    "file_format", [CSV, JSON], ids=lambda file_format: file_format.name
)
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=60, max_size=80)
)
def test_arbitrary_strings_round_trip_in_text_formats(
    spark, tmp_path_factory, file_format, texts
):
    rows = [(i, first, None, last, 1) for i, (first, last) in enumerate(texts)]
    _assert_round_trip(spark, tmp_path_factory.mktemp("export"), file_format, rows)


def test_settlement_parser_assigns_first_matching_status(spark):
    # These payment lines are synthetic test data.
    status_by_line = {
        None: "blank",
        "   ": "blank",
        "\t": "short",
        " payment_ref ": "header",
        "P1,R1,2024-01-01 10:00:00,5": "short",
        " ,R1,never,five,": "no_ref",
        "P1,R1,2023-02-29 10:00:00,five,": "bad_time",
        "P1,R1,2024-01-01 23:59:60,5,": "bad_time",
        "P1,R1,2024-01-01 10:00:00\n,5,": "bad_time",
        "P1,R1,2024-01-01 10:00:00,5\n,": "bad_amount",
        "P1,R1,2024-01-01 10:00:00,12345678901,": "bad_amount",
        "P1,R1,2024-01-01 10:00:00,.5,": "bad_amount",
    }
    valid_line = ' P1 , R1 , 2024-03-10 02:30:00 , -9999999999.9 , "a, b" '
    lines_df = create_df(
        spark, [(line,) for line in [*status_by_line, valid_line]], "raw_line string"
    )
    assert collect_tuples(
        parse_settlement_lines(lines_df).select("status", *FIELDS)
    ) == [
        *[(status, None, None, None, None, None) for status in status_by_line.values()],
        (
            "ok",
            "P1",
            "R1",
            datetime(2024, 3, 10, 2, 30),
            Decimal("-9999999999.90"),
            '"a, b"',
        ),
    ]
