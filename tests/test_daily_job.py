"""Integration tests for the daily job and its stages, run through the CLI where a command exists."""

import csv
import json
from unittest import mock

import pytest

from tests import odd_marketplace
from tests.support import to_multiset, write_inputs
from waybill import cli
from waybill.catalog import discover_queries
from waybill.model import kpis
from waybill.model.marketplace import open_marketplace
from waybill.model.rates import RATE_COLUMNS
from waybill.plans.daily import SNAPSHOT_NAME, run_daily
from waybill.plans.gate import compute_stored_totals
from waybill.plans.gold import GOLD_TABLES, read_analysis_weeks, build_gold
from waybill.plans.rates import RATE_TABLE
from waybill.quality.history import HISTORY_TABLE
from waybill.quality.standard import QUARANTINE_TABLE
from waybill.session import map_concurrently
from waybill.settings import Settings
from waybill.sources.exports import export_manifest
from waybill.sources.inputs import EXPORT_COLUMNS, input_location
from waybill.sources.warehouse import Warehouse

EXPECTED_TOTALS = {"gold_fact_order_items rows": 21, "DQ checks (latest run)": 13}

# Maps each stored table to the name of the SQL statement that defines its rows.
STATEMENT_BY_TABLE = {
    "silver_fx_daily": "fx_daily",
    "silver_orders": "clean_orders",
    "silver_order_items": "clean_order_items",
    "silver_order_reviews": "review_summary",
    "silver_products": "clean_products",
    "silver_customers": "clean_customers",
    "silver_sellers": "clean_sellers",
    "gold_fact_orders": "fact_orders",
    "gold_fact_order_items": "fact_order_items",
    "gold_weekly_kpis": "weekly_kpis",
    "gold_supplier_scorecard": "supplier_scorecard",
}

TABLES = odd_marketplace.CSV_SAFE_TABLES


def write_csv(path, header, rows):
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def write_landing_files(raw_dir):
    for export, header in EXPORT_COLUMNS.items():
        write_csv(raw_dir / f"{export}.csv", header, TABLES[f"raw_{export}"])
    rates = [
        (rate_date, currency, json.dumps(rate))
        for rate_date, currency, rate in TABLES["rate_snapshot"]
    ]
    write_csv(raw_dir / SNAPSHOT_NAME, RATE_COLUMNS, rates)
    (raw_dir / "expected.json").write_text(json.dumps(EXPECTED_TOTALS))
    return raw_dir


def run_cli(command, warehouse, *options):
    return cli.main(
        ["--quiet", command, "--schema", warehouse.schema, *map(str, options)]
    )


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("inputs"), **TABLES)


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Return a warehouse whose first run failed between the fact and KPI table writes and whose rerun succeeded."""
    warehouse = Warehouse.temporary(spark)
    raw_dir = str(write_landing_files(tmp_path_factory.mktemp("raw")))
    with mock.patch.object(
        kpis, "weekly_kpis", side_effect=OSError("outage")
    ), pytest.raises(OSError, match="outage"):
        run_daily(warehouse, raw_dir, EXPECTED_TOTALS)
    assert warehouse.exists("gold_fact_orders") and not warehouse.exists(
        "gold_weekly_kpis"
    )
    assert len(run_daily(warehouse, raw_dir, EXPECTED_TOTALS).tables) == 20
    return warehouse


def test_overwritten_tables_use_zstd_compression(restarted):
    for table in [*(export.table for export in export_manifest()), *STATEMENT_BY_TABLE]:
        assert {file.split(".")[-2] for file in restarted.read(table).inputFiles()} == {
            "zstd"
        }, table


def test_all_reports_resolve_columns_against_stored_tables(spark, restarted, inputs):
    for table in ("order_changes", "rate_feed_files", "restock_orders"):
        restarted.attach(table, input_location(inputs, table))
    report_queries = [
        query
        for query in discover_queries().values()
        if not query.__module__.startswith("waybill.plans")
    ]
    assert all(
        map_concurrently(
            spark, lambda query: query(spark, restarted).columns, report_queries
        )
    )


def test_queries_read_gold_built_with_custom_settings_and_detect_data_loss(
    spark, restarted, warehouse
):
    warehouse.replace_all(
        {
            table: restarted.read(table)
            for table in STATEMENT_BY_TABLE
            if table.startswith("silver")
        }
    )
    build_gold(
        warehouse, Settings(complaint_max_score=5, canceled_statuses=["delivered"])
    )
    for name in (
        "fact_orders",
        "fact_order_items",
        "weekly_kpis",
        "supplier_scorecard",
    ):
        query_rows = to_multiset(discover_queries()[name](spark, warehouse))
        assert (
            query_rows
            == to_multiset(warehouse.read(f"gold_{name}"))
            != to_multiset(restarted.read(f"gold_{name}"))
        )
    assert open_marketplace(spark, warehouse).canceled_statuses == ["delivered"]
    warehouse.replace(
        "gold_supplier_scorecard", restarted.read("gold_supplier_scorecard").limit(0)
    )
    failures = (
        discover_queries()["reconcile"](spark, warehouse)
        .filter("result = 'FAIL'")
        .collect()
    )
    assert [row.test for row in failures] == [
        "gold_supplier_scorecard items",
        "gold_supplier_scorecard revenue EUR",
    ]


def test_successful_run_prints_tables_checks_and_gate_results(
    warehouse, tmp_path, capsys
):
    assert (
        run_cli(
            "daily",
            warehouse,
            "--raw-dir",
            write_landing_files(tmp_path),
            "--expected",
            tmp_path / "expected.json",
        )
        == 0
    )
    rows = [
        [cell.strip() for cell in line.split("|")[1:-1]]
        for line in capsys.readouterr().out.splitlines()[3:-2]
    ]
    assert to_multiset(row[:1] for row in rows) == {
        ("table",): 20,
        ("check",): 13,
        ("gate",): 2,
    }
    assert rows[-1] == [
        "gate",
        "2",
        "gold_fact_order_items rows",
        "21.00",
        "NULL",
        "21.00",
        "PASS",
    ]


def test_query_command_reads_stored_dq_history(spark, restarted, tmp_path):
    assert run_cli("query", restarted, "dq_score", "--out", tmp_path / "scores") == 0
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "scores")).select("checks")
    ) == {(13,): 2}


def test_gold_tables_have_comments_and_analysis_weeks_are_sorted(restarted):
    assert all(
        restarted.comment(table).startswith("One row per") for table in GOLD_TABLES
    )
    weeks = [str(week.week_start) for week in read_analysis_weeks(restarted).collect()]
    assert weeks == ["2017-02-27", "2018-02-26", "2018-03-05", "2018-08-27"]


def test_validate_accepts_printed_totals_and_rejects_modified_totals(
    restarted, tmp_path, capsys, caplog
):
    assert run_cli("totals", restarted) == 0
    totals = json.loads(capsys.readouterr().out)
    path = tmp_path / "expected.json"
    path.write_text(json.dumps(totals))
    assert (len(totals), run_cli("validate", restarted, "--expected", path)) == (17, 0)
    path.write_text(json.dumps(totals | {"late orders": 0, "revenue EUR": 0}))
    assert run_cli("validate", restarted, "--expected", path) == 1
    assert "drifted: late orders, revenue EUR" in caplog.text


def test_reconciliation_reports_gold_table_with_missing_rows(
    restarted, warehouse, caplog
):
    assert run_cli("cross-foot", restarted) == 0
    gold_dfs = {table: restarted.read(table) for table in GOLD_TABLES}
    warehouse.replace_all(
        gold_dfs
        | {
            "gold_weekly_kpis": gold_dfs["gold_weekly_kpis"].filter(
                "is_analysis_period"
            )
        }
    )
    assert run_cli("cross-foot", warehouse) == 1
    assert "drifted: gold_weekly_kpis items" in caplog.text


def test_quarantine_row_count_matches_latest_run_failures(restarted):
    assert run_cli("quarantine", restarted) == 0
    assert (
        restarted.read(QUARANTINE_TABLE).count()
        == compute_stored_totals(restarted, {"DQ failed rows": 0}).tail(1)[0].actual
    )


def test_settings_file_overrides_export_files_and_rate_period(warehouse, tmp_path):
    (write_landing_files(tmp_path) / "suppliers.txt").write_text(
        "seller_id;seller_city;seller_state\ns9;Serra, Sul;xa\n"
    )
    settings = {
        "export_files": {"sellers": "suppliers.txt"},
        "csv_options": {"sellers": {"sep": ";", "multiLine": False}},
        "rate_period": ["2018-03-06", "2018-03-07"],
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    assert (
        run_cli(
            "bronze",
            warehouse,
            "--raw-dir",
            tmp_path,
            "--settings",
            tmp_path / "settings.json",
        )
        == 0
    )
    assert warehouse.read("bronze_sellers").first()[:4] == (
        "s9",
        "Serra, Sul",
        "xa",
        "suppliers.txt",
    )
    assert warehouse.read(RATE_TABLE).count() == 2


@pytest.mark.parametrize(
    "settings", [{"misspelt": 1}, {"export_files": {"misspelt": "a.csv"}}]
)
def test_unknown_setting_is_rejected(tmp_path, settings):
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    with pytest.raises(ValueError, match="unknown .*misspelt$"):
        export_manifest(Settings.from_file(tmp_path / "settings.json"))


@pytest.mark.parametrize("missing", [["orders.csv", "sellers.csv"], [SNAPSHOT_NAME]])
def test_nothing_is_loaded_when_inputs_are_missing(spark, warehouse, tmp_path, missing):
    write_landing_files(tmp_path)
    for name in missing:
        (tmp_path / name).unlink()
    with pytest.raises(FileNotFoundError, match=", ".join(missing)):
        run_daily(warehouse, str(tmp_path), EXPECTED_TOTALS)
    assert not spark.catalog.listTables(warehouse.schema)


def test_stages_run_individually_and_truncated_export_is_not_published(
    warehouse, tmp_path, caplog
):
    raw_args = ("--raw-dir", write_landing_files(tmp_path))
    expected_args = ("--expected", tmp_path / "expected.json")
    assert run_cli("bronze", warehouse, *raw_args) == 0
    assert cli.main(["silver", "--schema", warehouse.schema]) == 0
    assert "silver_orders: 22 rows" in caplog.text and "quality score 0." in caplog.text
    assert [
        int(line.split()[1]) for line in caplog.messages if line.startswith("check ")
    ] == list(range(1, 14))
    assert run_cli("publish", warehouse, *expected_args) == 0
    published_rows = {
        table: to_multiset(warehouse.read(table)) for table in GOLD_TABLES
    }

    write_csv(
        tmp_path / "order_items.csv",
        EXPORT_COLUMNS["order_items"],
        TABLES["raw_order_items"][:3],
    )
    assert (
        run_cli("daily", warehouse, *raw_args, *expected_args, "--hold-back-gold") == 1
    )
    assert "drifted: gold_fact_order_items rows" in caplog.text
    assert {
        table: to_multiset(warehouse.read(table)) for table in GOLD_TABLES
    } == published_rows
