import pytest

from tests.rows import make_rate_csv, make_rate, make_response
from tests.support import to_multiset, create_input_df
from waybill import cli
from waybill.model.rates import RATE_COLUMNS
from waybill.plans.rates import (
    FEED_LABEL,
    RATE_TABLE,
    SNAPSHOT_LABEL,
    choose_source,
    build_feed_source,
    load_rates,
)
from waybill.sources.rate_feed import read_snapshots

VALID_RESPONSE = make_response(
    "good", make_rate_csv({"2018-03-05": 4.0, "2018-03-01": 3.0, "2015-12-31": 1.0})
)
OTHER_CURRENCY_RESPONSE = make_response(
    "other", make_rate_csv({"2018-03-02": 7.0}), "qaa"
)
LATER_RESPONSE = make_response(
    "later",
    make_rate_csv({"2018-03-02": 9.0, "2018-03-05": 9.0, "2018-03-06": 5.0}),
    fetched="2018-03-16",
)
MALFORMED_RESPONSE = make_response("garbled", "<html>busy</html>")


def test_incremental_load_uses_per_currency_high_water_mark(spark, warehouse):
    batches = [
        [VALID_RESPONSE],
        [VALID_RESPONSE, LATER_RESPONSE, OTHER_CURRENCY_RESPONSE],
        [VALID_RESPONSE, LATER_RESPONSE, OTHER_CURRENCY_RESPONSE],
    ]
    reports = [
        load_rates(
            warehouse,
            build_feed_source(create_input_df(spark, "rate_feed_files", rows)),
        )
        for rows in batches
    ]
    assert [report.inserted for report in reports] == [2, 2, 0]
    assert to_multiset(
        warehouse.read(RATE_TABLE).select(*RATE_COLUMNS, "load_no")
    ) == to_multiset(
        [
            (*make_rate("2018-03-01", 3.0), 1),
            (*make_rate("2018-03-05", 4.0), 1),
            (*make_rate("2018-03-06", 5.0), 2),
            (*make_rate("2018-03-02", 7.0, "QAA"), 2),
        ]
    )


@pytest.mark.parametrize(
    ("responses", "label", "days", "reason"),
    [
        ([VALID_RESPONSE, MALFORMED_RESPONSE], FEED_LABEL, 3, None),
        ([make_response("blank", " ")], FEED_LABEL, 0, None),
        ([], FEED_LABEL, 0, None),
        ([MALFORMED_RESPONSE], SNAPSHOT_LABEL, 1, "were rejected"),
        (None, SNAPSHOT_LABEL, 1, "does not exist"),
    ],
)
def test_falls_back_to_snapshot_only_when_feed_is_unreadable(
    spark, tmp_path, responses, label, days, reason
):
    feed_path = tmp_path / "feed"
    snapshot_path = tmp_path / "snapshot.csv"
    snapshot_path.write_text(
        "rate_date,currency,rate_per_eur\n" + "2018-03-02,BRL,4.5\n" * 2
    )
    if responses is not None:
        create_input_df(spark, "rate_feed_files", responses).write.parquet(
            str(feed_path)
        )
    source = choose_source(spark, str(feed_path), str(snapshot_path))
    assert (source.label, source.rates.count()) == (label, days)
    assert (
        source.fallback_reason is None
        if reason is None
        else reason in source.fallback_reason
    )


def test_corrupt_files_are_skipped_and_readable_files_are_loaded(
    spark, tmp_path, caplog
):
    feed_path = tmp_path / "the feed"
    snapshot_path = tmp_path / "snapshot.csv"
    snapshot_path.write_text("rate_date,currency,rate_per_eur\n2018-03-02,BRL,4.5\n")
    feed_path.mkdir()
    (feed_path / "broken.parquet").write_text("corrupted on purpose")
    for location in (feed_path, feed_path / "broken.parquet"):
        source = choose_source(spark, str(location), str(snapshot_path))
        assert (
            source.label == SNAPSHOT_LABEL
            and "1 as unreadable" in source.fallback_reason
        )
    create_input_df(
        spark, "rate_feed_files", [VALID_RESPONSE, OTHER_CURRENCY_RESPONSE]
    ).repartition(2).write.parquet(str(feed_path), "append")
    source = choose_source(spark, str(feed_path), str(snapshot_path))
    assert (source.label, source.rates.count()) == (FEED_LABEL, 4)
    assert caplog.text.count("broken.parquet: it can't be read") == 3


def test_export_overwrites_only_selected_currency_partitions(spark, tmp_path):
    feed_path = str(tmp_path / "feed")
    output_dir = tmp_path / "snapshots"
    create_input_df(
        spark,
        "rate_feed_files",
        [VALID_RESPONSE, LATER_RESPONSE, OTHER_CURRENCY_RESPONSE],
    ).write.parquet(feed_path)
    export_args = [
        "--quiet",
        "export-rates",
        "--feed",
        feed_path,
        "--out",
        str(output_dir),
    ]
    assert (
        cli.main(export_args)
        == cli.main([*export_args, "--currencies", "BRL", "--end", "2018-03-05"])
        == 0
    )
    (snapshot_path,) = output_dir.glob("*BRL/*.csv")
    assert snapshot_path.read_text().split() == [
        "rate_date,currency,rate_per_eur",
        "2018-03-01,BRL,3.0",
        "2018-03-02,BRL,9.0",
        "2018-03-05,BRL,9.0",
    ]
    assert make_rate("2018-03-02", 7.0, "QAA") in to_multiset(
        read_snapshots(spark, str(output_dir))
    )
