"""Reconcile the stored report with recomputed history.

Within the time span covered by a line's sensor rows, every computed batch is upserted and every other stored row
is deleted. Rows outside the spans are left unchanged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from batchgauge.functions.clock import month_of
from batchgauge.functions.sql import named_columns
from batchgauge.operators.merge import NEW_ID
from batchgauge.operators.ordered import Series, preceding_max, number_rows, scan
from batchgauge.operators.report import REPORT_KEY
from batchgauge.operators.resume import PK_IF_TIMESTAMPED
from batchgauge.schemas import (
    REPORT_NOTES_SCHEMA,
    STORED_REPORT_SCHEMA,
    WRITTEN_REPORT_SCHEMA,
)
from batchgauge.session import prepare_lookup_table, materialize


class RebuildResult(NamedTuple):
    """The result of `rebuild_report`.

    Attributes:
        report: The complete rebuilt report.
        keys: The `action`, `stored_pk` and new `pk` of each replaced or inserted row.
        former: The previous version of each replaced or deleted row, with its `action` and `successor_pk`.
    """

    report: DataFrame
    keys: DataFrame
    former: DataFrame


def get_line_spans(samples_df: DataFrame) -> DataFrame:
    """Return a lookup table of each line's `first_dt` and `last_dt`."""
    return prepare_lookup_table(
        samples_df.groupBy("line_id").agg(
            *named_columns(first_dt="min(dt)", last_dt="max(dt)")
        )
    )


def rebuild_report(
    stored_df: DataFrame, computed_df: DataFrame, spans_df: DataFrame
) -> RebuildResult:
    """Replace the stored rows that start within the spans from `get_line_spans` with the computed rows.

    Computed rows must be unique by line and batch start, and are read twice. If several stored rows match a computed
    row, the one with the highest `pk` is replaced. It keeps its `id` and notes, but unlike in a refresh, nulls
    overwrite existing values.
    """
    with_spans_df = stored_df.join(spans_df, "line_id", "left")
    in_span = "behind_start_datetime BETWEEN first_dt AND last_dt"
    in_span_df = with_spans_df.filter(in_span).select(*STORED_REPORT_SCHEMA)
    out_of_span_df = with_spans_df.filter(f"({in_span}) IS NOT TRUE")
    latest_pks_df = in_span_df.groupBy(*REPORT_KEY).agg(
        *named_columns(stored_pk="max(pk)")
    )
    batches_df = computed_df.select(*REPORT_KEY).join(
        latest_pks_df, list(REPORT_KEY), "left"
    )
    keys_df = materialize(_assign_primary_keys(batches_df, stored_df, out_of_span_df))

    preserved_df = in_span_df.selectExpr("pk AS stored_pk", "id", *REPORT_NOTES_SCHEMA)
    rebuilt_df = computed_df.join(keys_df, list(REPORT_KEY)).join(
        preserved_df.join(latest_pks_df, "stored_pk"), list(REPORT_KEY), "left"
    )
    rebuilt_df = rebuilt_df.selectExpr(
        "pk",
        f"coalesce(id, {NEW_ID}) AS id",
        *WRITTEN_REPORT_SCHEMA,
        *REPORT_NOTES_SCHEMA,
    )
    successors_df = keys_df.filter("action = 'replace'").selectExpr(
        "stored_pk AS pk", "action", "pk AS successor_pk"
    )
    return RebuildResult(
        report=out_of_span_df.select(*STORED_REPORT_SCHEMA).unionByName(rebuilt_df),
        keys=keys_df.drop(*REPORT_KEY),
        former=in_span_df.join(successors_df, "pk", "left").fillna("delete", "action"),
    )


def _assign_primary_keys(
    batches_df: DataFrame, stored_df: DataFrame, out_of_span_df: DataFrame
) -> DataFrame:
    """Assign primary keys that increase with batch start within each line, so the next refresh resumes correctly.

    A refresh resumes at a line's highest key. That key must belong to the last rebuilt batch, unless the line
    continues past the span, in which case the rebuilt batches get keys below all existing ones. Lines that already
    satisfy this ordering keep their keys, which makes rebuilds idempotent.
    """
    numbered_df = number_rows(batches_df, REPORT_KEY, "batch_no")
    min_pk, max_pk = stored_df.selectExpr(
        "least(min(pk), 1)", "greatest(max(pk), 0)"
    ).first()
    series = Series(
        ["line_id"], ["behind_start_datetime"], month_of("behind_start_datetime")
    )
    is_increasing = "stored_pk IS NOT NULL AND (earlier_pk > stored_pk) IS NOT TRUE"
    batches_by_line = scan(
        numbered_df, series, earlier_pk=preceding_max("stored_pk")
    ).groupBy("line_id")
    checkpoint_aggs = named_columns(
        checkpoint_pk=f"max({PK_IF_TIMESTAMPED})",
        goes_on=f"max_by(behind_start_datetime > last_dt, {PK_IF_TIMESTAMPED})",
    )
    lines_df = batches_by_line.agg(
        *named_columns(in_order=f"bool_and({is_increasing})", last_pk="max(stored_pk)")
    ).join(out_of_span_df.groupBy("line_id").agg(*checkpoint_aggs), "line_id", "left")
    pk_expr = f"""CASE
        WHEN in_order AND (checkpoint_pk IS NULL OR goes_on = (checkpoint_pk > last_pk)) THEN stored_pk
        WHEN goes_on THEN batch_no + {min_pk - numbered_df.count() - 1}
        ELSE batch_no + {max_pk}
    END"""
    output_columns = named_columns(
        pk=pk_expr, action="if(stored_pk IS NULL, 'insert', 'replace')"
    )
    return numbered_df.join(prepare_lookup_table(lines_df), "line_id").select(
        *REPORT_KEY, "stored_pk", *output_columns
    )
