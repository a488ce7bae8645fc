"""Tests for the tables written by the maintenance jobs."""

from __future__ import annotations

from batchgauge.operators.integrity import classify_duplicates
from batchgauge.plans import maintenance
from batchgauge.schemas import STORED_REPORT_SCHEMA
from batchgauge.sources.plant import read_table
from batchgauge.sources.table import Table
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows


def test_duplicate_cleanup_accounts_for_all_rows_and_leaves_no_duplicates(
    spark, awkward_plant, tmp_path
):
    maintenance.report_duplicate_cleanup(spark, awkward_plant, str(tmp_path))
    cleaned_df, discarded_df = (
        Table(spark, f"{tmp_path}/{name}_reports").read()
        for name in ("cleaned", "discarded")
    )
    assert collect_sorted_rows(
        discarded_df.select("decision").distinct(), "decision"
    ) == [("remove",), ("unusable",)]
    assert classify_duplicates(cleaned_df).filter("decision <> 'keep'").isEmpty()

    combined_df = cleaned_df.unionByName(discarded_df.select(*STORED_REPORT_SCHEMA))
    assert_same_rows(combined_df, read_table(spark, awkward_plant, "batch_reports"))


def test_rollup_backfill_writes_full_schema_and_preserves_existing_values(
    spark, awkward_plant, tmp_path
):
    maintenance.report_rollup_backfill(spark, awkward_plant, str(tmp_path))
    backfilled_df = Table(spark, f"{tmp_path}/backfilled_reports").read()
    legacy_df = read_table(spark, awkward_plant, "legacy_reports")
    assert backfilled_df.dtypes == list(STORED_REPORT_SCHEMA.items())
    assert_same_rows(backfilled_df.select(*legacy_df.columns), legacy_df)


def test_schema_evolution_is_idempotent(spark, awkward_plant, tmp_path):
    assert_same_rows(
        *(
            maintenance.report_schema_evolution(spark, awkward_plant, str(tmp_path))
            for _ in range(2)
        )
    )
