import csv
import gzip
import random
import threading
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import odd_marketplace
from tests.support import to_multiset, final_plan, create_df, create_input_df
from waybill.operators.components import connected_components
from waybill.operators.dedupe import latest_row
from waybill.session import run_concurrently, session_settings
from waybill.sources import exports, rate_feed
from waybill.sources.exports import PROVENANCE_COLUMNS, read_export, write_export
from waybill.sources.inputs import EXPORT_COLUMNS
from waybill.sources.keyed_table import KeyedTable, RowSet
from waybill.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    release,
    create_scratch_folder,
)
from waybill.sources.warehouse import TableDoc, Warehouse
from waybill.streaming.bronze import BronzeIngest
from waybill.streaming.sources import read_export_stream

STOCK_SCHEMA = "product string, units int"


def generate_edge_case_rows(line_breaks=("\n", "\r\n", "\r")):
    """Generate rows of random text from characters that CSV readers tend to alter."""
    tokens = [
        '"',
        '"',
        ",",
        *line_breaks,
        "\\",
        " ",
        "\t",
        "é",
        "📦",
        "#",
        "NULL",
        "left",
    ]
    rng = random.Random(3)
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "ab")
        for _ in range(2000)
    ]
    return [*rows, ("left", "right"), (None, None), ("x" * 100_000, "y")]


def write_csv_file(path, rows, line_terminator="\n", header=("left", "right")):
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *rows])


@pytest.fixture
def tiny_blocks(spark, monkeypatch):
    """Lower the size thresholds so that a file of a few kilobytes counts as large and is split into many partitions."""
    monkeypatch.setattr(exports, "MAX_UNSPLIT_BYTES", 1000)
    monkeypatch.setattr(exports, "MAX_UNSPLIT_MULTILINE_BYTES", 2000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        yield


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = generate_edge_case_rows()
    write_export(
        create_df(spark, "left string, right string", rows).repartition(3),
        str(tmp_path / "export"),
    )
    loaded_df = read_export(spark, str(tmp_path / "export"))
    assert to_multiset(loaded_df.drop(*PROVENANCE_COLUMNS)) == to_multiset(
        (left or None, right or None) for left, right in rows
    )
    file_names = {path.name for path in (tmp_path / "export").glob("*.csv")}
    provenance = loaded_df.select(*PROVENANCE_COLUMNS).distinct().collect()
    assert {name for name, _ in provenance} == file_names and len(
        {ingested_at for _, ingested_at in provenance}
    ) == 1


def test_reads_crlf_file_with_special_characters_in_name(spark, tmp_path):
    path = tmp_path / "a b+100%.csv"
    path.write_bytes(b'\xef\xbb\xbfid,note\r\n1,"two\r\nlines"\r\n')
    loaded_df = read_export(spark, str(path)).select("id", "note", "_source_file")
    assert to_multiset(loaded_df) == to_multiset([("1", "two\r\nlines", path.name)])


def test_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,note\n1,a\n")
    (tmp_path / "two.csv").write_text("note,id\nb,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_export(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_large_files_are_split_on_record_boundaries(
    spark, tmp_path, tiny_blocks, record_end
):
    multi_block_row = ('looks, like\n\n"a", record\r\n' * 500, "two\nfields")
    rows_by_file = {
        "a+b.csv": [*generate_edge_case_rows(), multi_block_row],
        "large.csv": generate_edge_case_rows()[:500],
        "medium.csv": [("a\nb", "c")] * 150,
        "small.csv": [("a", "b")],
    }
    for name, rows in rows_by_file.items():
        write_csv_file(tmp_path / name, rows, record_end)
    assert to_multiset(
        read_export(spark, str(tmp_path)).drop("_ingested_at")
    ) == to_multiset(
        (left or None, right or None, name)
        for name, rows in rows_by_file.items()
        for left, right in rows
    )


def run_stream_ingest(spark, source_dir, **options):
    job = BronzeIngest(spark, f"{source_dir}-job")
    job.start(
        read_export_stream(spark, str(source_dir), "category_translation", **options)
    ).awaitTermination()
    return job.result()


def test_mixed_lf_and_crlf_files_preserve_embedded_line_breaks(spark, tmp_path):
    rows = generate_edge_case_rows(line_breaks=("\n", "\r\n"))
    for name, line_terminator in {"unix.csv": "\n", "windows.csv": "\r\n"}.items():
        write_csv_file(
            tmp_path / name,
            rows,
            line_terminator,
            EXPORT_COLUMNS["category_translation"],
        )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress((tmp_path / "windows.csv").read_bytes())
    )
    for loaded_df in (
        read_export(spark, str(tmp_path)),
        run_stream_ingest(spark, tmp_path),
    ):
        assert to_multiset(loaded_df.drop(*PROVENANCE_COLUMNS)) == to_multiset(
            (left or None, right or None) for left, right in rows * 3
        )


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_stream_with_explicit_line_separator_preserves_bare_carriage_returns(
    spark, tmp_path, record_end
):
    write_csv_file(
        tmp_path / "a.csv",
        generate_edge_case_rows(),
        record_end,
        EXPORT_COLUMNS["category_translation"],
    )
    loaded_df = run_stream_ingest(spark, tmp_path, lineSep=record_end).drop(
        *PROVENANCE_COLUMNS
    )
    assert to_multiset(loaded_df) == to_multiset(
        (left or None, right or None) for left, right in generate_edge_case_rows()
    )


# Some of these lines are intentionally malformed.
@pytest.mark.parametrize(
    ("lines", "is_split"),
    [
        (['5" disk;a', "", "short", "too;many;fields", '"";x'], True),
        (['"two\r\nlines";"a\rb"', "", '"a\n\n";b', "short", "too;many;fields"], True),
        (['5" disk;a', '"two\r\nlines";b', '3" disk;c'], False),
        (['"closed"early;a', "  ", "lone\rreturn;b"], False),
    ],
)
@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_parsed_values_are_independent_of_file_size(
    spark, tmp_path, request, lines, is_split, record_end
):
    (tmp_path / "a.csv").write_bytes(
        record_end.join(["left;right", *lines, *["a;b"] * 3000, ""]).encode()
    )
    small_file_rows = to_multiset(
        read_export(spark, str(tmp_path), sep=";").drop(*PROVENANCE_COLUMNS)
    )
    request.getfixturevalue("tiny_blocks")
    large_file_df = read_export(spark, str(tmp_path), sep=";").drop(*PROVENANCE_COLUMNS)
    assert (
        to_multiset(large_file_df) == small_file_rows
        and small_file_rows["a", "b"] == 3000
    )
    assert (
        len(to_multiset(large_file_df.select(F.spark_partition_id()))) > 1
    ) == is_split


def test_multiline_file_between_size_thresholds_is_read_unsplit(
    spark, tmp_path, tiny_blocks
):
    write_csv_file(tmp_path / "medium.csv", [("a\nb", "c")] * 150)
    assert to_multiset(read_export(spark, str(tmp_path)).drop(*PROVENANCE_COLUMNS)) == {
        ("a\nb", "c"): 150
    }


def test_large_file_without_multiline_records_is_split_without_shuffle(
    spark, tmp_path, tiny_blocks
):
    rows = generate_edge_case_rows(line_breaks=())
    write_csv_file(tmp_path / "large.csv", rows)
    loaded_df = read_export(spark, str(tmp_path)).drop(*PROVENANCE_COLUMNS)
    assert to_multiset(loaded_df) == to_multiset(
        (left or None, right or None) for left, right in rows
    )
    assert (
        "Exchange" not in final_plan(loaded_df)
        and loaded_df.select(F.spark_partition_id()).distinct().count() > 5
    )


@pytest.mark.parametrize("text", ["right,left\n", 'right,left\n"a\nb",c\n'])
def test_large_file_read_fails_on_header_mismatch(spark, tmp_path, tiny_blocks, text):
    # The second file is intentionally malformed.
    write_csv_file(tmp_path / "good.csv", [("a", "b")] * 5000)
    (tmp_path / "malformed.csv").write_text(text + "a,b\n" * 500)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_export(spark, str(tmp_path)).collect()


def test_older_rejections_beyond_log_limit_are_counted_and_summarized(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(rate_feed, "MAX_LOGGED_REJECTIONS", 1)
    assert (
        rate_feed.log_rejections(
            create_input_df(spark, "rate_feed_files", odd_marketplace.RESPONSES)
        )
        == 4
    )
    assert len(caplog.messages) == 2 and caplog.messages[1].startswith("3 older")


def test_rate_feed_validates_header_and_dates_per_response(spark, caplog):
    responses_df = create_input_df(spark, "rate_feed_files", odd_marketplace.RESPONSES)
    assert rate_feed.log_rejections(responses_df) == 4
    assert sorted(
        message.removeprefix("rejected rate file ") for message in caplog.messages
    ) == [
        "bad day: TIME_PERIOD is not a date",
        "error page: header lacks TIME_PERIOD and OBS_VALUE",
        "renamed: header lacks OBS_VALUE",
        "short line: TIME_PERIOD is not a date",
    ]
    rates_df = rate_feed.parse_responses(responses_df).filter(
        "file_name IN ('first', 'quoted', 'bad day')"
    )
    assert to_multiset(rates_df.drop("file_name", "fetched_at")) == to_multiset(
        [
            ("BRL", date(2018, 3, 2), 4.0),
            ("BRL", date(2018, 3, 6), 4.25),
            ("QAA", date(2018, 3, 1), 2.5),
        ]
    )


def test_replace_overwrites_data_schema_and_comments(spark, warehouse):
    warehouse.replace("stock", spark.range(3), TableDoc("outdated"))
    comment = 'it\'s 100% \\ "current"'
    warehouse.replace(
        "stock",
        create_df(spark, STOCK_SCHEMA, [("lamp", 2)]),
        TableDoc(comment, {"units": comment}),
    )
    stored_df = warehouse.read("stock")
    assert to_multiset(stored_df) == to_multiset([("lamp", 2)])
    assert warehouse.comment("stock") == comment
    assert [
        column.description
        for column in spark.catalog.listColumns(warehouse.name("stock"))
    ] == [None, comment]


def test_insert_new_preserves_existing_rows_and_files(spark, warehouse):
    initial_df = create_df(spark, STOCK_SCHEMA, [("lamp", 2), ("lamp", 1), (None, 5)])
    assert warehouse.insert_new("stock", initial_df, ["product"]) == (3, 2)
    initial_files = set(warehouse.read("stock").inputFiles())
    incoming_df = create_df(spark, STOCK_SCHEMA, [("lamp", 9), (None, 9), ("rug", 4)])
    assert [
        warehouse.insert_new("stock", incoming_df, ["product"]) for _ in range(2)
    ] == [(3, 1), (3, 0)]
    assert to_multiset(warehouse.read("stock")) == to_multiset(
        [("lamp", 1), (None, 5), ("rug", 4)]
    )
    assert initial_files < set(warehouse.read("stock").inputFiles())


def test_new_catalog_discovers_existing_tables_at_location(spark, tmp_path):
    Warehouse(spark, "earlier_session", str(tmp_path)).replace(
        "stock", create_df(spark, STOCK_SCHEMA, [("lamp", 2)])
    )
    assert to_multiset(
        Warehouse(spark, "later_session", str(tmp_path)).read("stock")
    ) == to_multiset([("lamp", 2)])


def test_release_is_visible_only_after_publish(spark, warehouse):
    versions = [
        create_df(spark, STOCK_SCHEMA, [("lamp", 1)]),
        create_df(spark, STOCK_SCHEMA, [("rug", 2)]),
        spark.range(3),
    ]
    warehouse.replace("stock", versions[0])
    for previous_df, new_df in zip(versions, versions[1:]):
        release = warehouse.new_release()
        release.replace("stock", new_df, TableDoc("released"))
        assert to_multiset(warehouse.read("stock")) == to_multiset(previous_df)
        warehouse.publish(release, "stock")
        assert (to_multiset(warehouse.read("stock")), warehouse.comment("stock")) == (
            to_multiset(new_df),
            "released",
        )


def test_publish_supports_partitioned_unpartitioned_and_empty_tables(spark, warehouse):
    warehouse.replace(
        "stock", create_df(spark, STOCK_SCHEMA, [("old", 0)]), partition_by="units"
    )
    for rows, partition_column in [
        ([("lamp", 1)], None),
        ([("rug", 2), ("bed", None)], "units"),
        ([], "units"),
    ]:
        release = warehouse.new_release()
        release.replace(
            "stock",
            create_df(spark, STOCK_SCHEMA, rows),
            TableDoc("x", {"product": "name"}),
            partition_by=partition_column,
        )
        warehouse.publish(release, "stock")
        assert to_multiset(warehouse.read("stock")) == to_multiset(rows)
        assert warehouse.read("stock").schema["product"].metadata == {"comment": "name"}


def test_new_catalog_reads_latest_published_or_replaced_version(spark, warehouse):
    def count_rows_in_new_catalog(schema):
        return Warehouse(spark, schema, warehouse.root.location).read("numbers").count()

    warehouse.replace("numbers", spark.range(1))
    for row_count, should_publish in [(2, True), (3, True), (4, False)]:
        release = warehouse.new_release()
        release.replace("numbers", spark.range(row_count))
        if should_publish:
            warehouse.publish(release, "numbers")
    assert count_rows_in_new_catalog("after_publishing") == 3
    warehouse.replace("numbers", spark.range(5))
    assert count_rows_in_new_catalog("after_replacing") == 5


def test_keyed_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(4), {}
    table = KeyedTable(
        spark, str(tmp_path), STOCK_SCHEMA, ["product"], snapshot_every=2
    )
    assert (table.last_batch(), table.read().count()) == (-1, 0)
    for batch_id in range(6):
        changes = {
            product: rng.choice([0, 1, 2, None])
            for product in rng.sample([*"abcd", None], 3)
        }
        table.upsert(
            batch_id,
            create_df(spark, STOCK_SCHEMA, changes.items()),
            delete_if=F.col("units") == 0,
        )
        expected = {
            product: units
            for product, units in (expected | changes).items()
            if units != 0
        }
        assert to_multiset(table.read()) == to_multiset(expected.items())
    lookup_keys_df = create_df(spark, "product string", [("a",), ("a",), (None,)])
    assert to_multiset(table.matching(lookup_keys_df)) == to_multiset(
        row for row in expected.items() if row[0] in ("a", None)
    )
    obsolete_folders = {Path(folder).name for folder in table.obsolete_folders()}
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert (
        len(active_folders) == 2
        and obsolete_folders
        == {folder.name for folder in tmp_path.iterdir()} - active_folders
    )


def test_keyed_table_expires_only_its_own_superseded_folders(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["product"]).upsert(
        0, create_df(spark, STOCK_SCHEMA, [("from an earlier run", 0)])
    )
    table = KeyedTable(
        spark, str(tmp_path), STOCK_SCHEMA, ["product"], snapshot_every=2, expires=True
    )

    def list_folders():
        return sorted(
            folder.name[11:13] + folder.name.split("-")[1]
            for folder in tmp_path.iterdir()
        )

    for batch_id in range(1, 5):
        table.upsert(batch_id, create_df(spark, STOCK_SCHEMA, [("lamp", batch_id)]))
    assert list_folders() == [
        "0-changes",
        "2-snapshot",
        "3-changes",
        "4-changes",
        "4-snapshot",
    ]
    table.expire()
    assert list_folders() == ["0-changes", "4-changes", "4-snapshot"]
    assert to_multiset(table.read()) == to_multiset(
        [("from an earlier run", 0), ("lamp", 4)]
    )


def test_keyed_table_ignores_replayed_and_failed_batches(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["product"])
    table.upsert(3, create_df(spark, STOCK_SCHEMA, [("lamp", 1)]))
    table.upsert(3, create_df(spark, STOCK_SCHEMA, [("lamp", 2)]))
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(
            4,
            spark.range(1).select(
                F.raise_error("disk on fire").cast("string").alias("product")
            ),
        )
    assert (table.last_batch(), to_multiset(table.read())) == (
        3,
        to_multiset([("lamp", 1)]),
    )
    table.upsert(4, create_df(spark, STOCK_SCHEMA, [("lamp", 4)]))
    assert to_multiset(table.read()) == to_multiset([("lamp", 4)])
    with pytest.raises(ValueError, match="can't go back"):
        table.upsert(0, create_df(spark, STOCK_SCHEMA, []))


def test_merge_records_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["product"])
    keep_max_units = latest_row(["units"], ["units"])
    table.merge(
        0,
        create_df(spark, STOCK_SCHEMA, [("lamp", 5), ("rug", 5), ("vase", 5)]),
        keep_max_units,
    )
    table.merge(
        1,
        create_df(
            spark,
            STOCK_SCHEMA,
            [("lamp", 7), ("lamp", 6), ("rug", 4), ("vase", 5), ("bed", None)],
        ),
        keep_max_units,
    )
    assert to_multiset(table.changes(1)) == to_multiset(
        [("lamp", 7, 1), ("lamp", 5, -1), ("bed", None, 1)]
    )
    assert to_multiset(table.read()) == to_multiset(
        [("lamp", 7), ("rug", 5), ("vase", 5), ("bed", None)]
    )


def test_row_set_deduplicates_across_snapshots(spark, tmp_path):
    table = RowSet(spark, str(tmp_path), STOCK_SCHEMA, snapshot_every=2)
    seen = set()
    for batch_id in range(4):
        rows = [
            ("lamp", batch_id),
            ("lamp", batch_id),
            ("lamp", batch_id + 1),
            (None, None),
        ]
        table.add(batch_id, create_df(spark, STOCK_SCHEMA, rows))
        assert to_multiset(
            table.changes(batch_id).select(table.columns)
        ) == to_multiset(set(rows) - seen)
        seen |= set(rows)
    assert to_multiset(table.read()) == to_multiset(seen)


def test_small_batch_writes_one_file_regardless_of_shuffle_partitions(spark, tmp_path):
    table = RowSet(spark, str(tmp_path), "id bigint")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        table.add(0, spark.range(1000).select((F.col("id") % 500).alias("id")))
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 500)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_release_accepts_only_materialized_dataframes(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            components_df = connected_components(
                spark.range(40).select("id", F.col("id") + 1).toDF("one", "other")
            )
            materialized_df = materialize(components_df, "chain")
    assert len(list(tmp_path.iterdir())) == 2
    with pytest.raises(KeyError):
        release(materialized_df.filter("node > 0"))
    release(materialized_df)
    assert len(list(tmp_path.iterdir())) == 1 and components_df.count() == 40


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise OSError("no space")

    with pytest.raises(OSError, match="no space"):
        run_concurrently(
            spark,
            fail,
            lambda: results.append(failure_event.wait() and spark.range(5).count()),
        )
    assert results == [5]
