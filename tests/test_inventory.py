"""Tests for cleaning a CSV export, quarantining invalid rows and loading the warehouse."""

import csv
import logging

import pytest
from pyspark.sql import functions as F

from acrewatt.plans.inventory.cleaning import load_facilities, run_cleaning
from acrewatt.plans.inventory.validation import facility_validation
from acrewatt.sources.tables import INVENTORY_COLUMNS
from acrewatt.sources.warehouse import Warehouse
from tests.builders import FIELDS, facility, read_rows
from tests.support import (
    assert_same_rows,
    executed_plan,
    keyed,
    collect_records,
    run_reference_sql,
)


def write_export_csv(path, rows, columns=tuple(FIELDS["facilities"]), line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, columns, extrasaction="ignore", lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_cleaning_preserves_text_values(
    spark, mixed_data, tmp_path, caplog, line_end
):
    csv_path = write_export_csv(
        tmp_path / "export.csv", read_rows(mixed_data, "facilities"), line_end=line_end
    )
    with caplog.at_level(logging.INFO, "acrewatt"):
        cleaned_df = run_cleaning(spark, csv_path, str(tmp_path / "clean"))
    assert_same_rows(cleaned_df, run_reference_sql("clean_inventory", mixed_data))
    (counts,) = collect_records(run_reference_sql("cleaning_stats", mixed_data))
    assert all(f"'{name}': {count}" in caplog.text for name, count in counts.items())


def test_parses_capacity_ranges(spark, odd_data):
    ranges = {
        row["mw"]: (row["mw_min"], row["mw_max"])
        for row in collect_records(load_facilities(spark, odd_data))
    }
    expected = {
        "960": (960, 960),
        "1,200—2,400": (1200, 2400),
        "150−175": (150, 175),
        "40 - 60": (40, 60),
        "10-20-30": (10, 20),
        "-5": (None, 5),
        "75-": (75, None),
        "NaN": (None, None),
        "30 MW": (None, None),
    }
    assert {text: ranges[text] for text in expected} == expected


def test_extra_columns_pass_through_and_rows_are_numbered_in_file_order(
    spark, tmp_path
):
    rows = [facility(0, facility_name=name, **{"cooling.type": name}) for name in "cab"]
    csv_path = write_export_csv(
        tmp_path / "export.csv", rows, (*INVENTORY_COLUMNS, "cooling.type")
    )
    cleaned_rows = collect_records(
        run_cleaning(spark, csv_path, str(tmp_path / "clean")).orderBy("source_row")
    )
    assert [row["cooling.type"] for row in cleaned_rows] == list("cab")


def test_missing_column_error_includes_column_name(spark, tmp_path):
    csv_path = write_export_csv(
        tmp_path / "export.csv",
        [facility(1)],
        [name for name in INVENTORY_COLUMNS if name != "mw"],
    )
    with pytest.raises(ValueError, match=r"column\(s\) mw$"):
        run_cleaning(spark, csv_path, str(tmp_path / "clean"))


def test_scan_prunes_unused_columns(spark, odd_data):
    plan = executed_plan(load_facilities(spark, odd_data).select("state"))
    assert "ReadSchema: struct<state:string,lat:string,long:string>" in plan
    assert plan.count("RLIKE") == 2


def test_quarantine_contains_exactly_the_dropped_rows_with_raw_values(
    spark, odd_data, tmp_path
):
    facility_validation(spark, odd_data, quarantine=str(tmp_path / "quarantine"))
    quarantined_rows = keyed(
        spark.read.parquet(str(tmp_path / "quarantine")), "source_row"
    )
    valid_rows = keyed(run_reference_sql("clean_inventory", odd_data), "source_row")
    assert all(row.pop("problems") for row in quarantined_rows.values())
    raw_rows = read_rows(odd_data, "facilities")
    assert quarantined_rows == {
        row["source_row"]: row
        for row in raw_rows
        if row["source_row"] not in valid_rows
    }


def test_warehouse_load_replaces_all_rows_despite_duplicate_inserts(spark, monkeypatch):
    warehouse = Warehouse.for_session(spark)
    warehouse.replace_rows(
        "loads", spark.range(5).withColumn("note", F.lit("old")), "id"
    )

    original_append = Warehouse._append
    monkeypatch.setattr(
        Warehouse,
        "_append",
        lambda self, df, table: original_append(self, df.union(df), table),
    )
    new_df = spark.range(3, 9).selectExpr("id", "if(id = 4, NULL, 'new') AS note")
    assert_same_rows(warehouse.replace_rows("loads", new_df, "id"), new_df)


def test_failed_warehouse_load_preserves_existing_rows(spark):
    warehouse = Warehouse.for_session(spark)
    table_df = warehouse.replace_rows("kept_loads", spark.range(5), "id")
    with pytest.raises(Exception, match="surprise"):
        warehouse.replace_rows(
            "kept_loads", spark.range(2).withColumn("surprise", F.lit(1)), "id"
        )
    assert table_df.count() == 5
