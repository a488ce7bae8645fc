"""Audits of the target records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchgauge.functions.clock import (
    MINUTE,
    epoch_second,
    floor_to,
    month_of,
    from_epoch_second,
)
from batchgauge.functions.signals import clean_spec
from batchgauge.functions.sql import all_not_null, explode_variants, named_columns
from batchgauge.operators.cells import build_spec_cells
from batchgauge.operators.intervals import IntervalIndex
from batchgauge.operators.ordered import Series, collapse_runs, keep_first, number_runs
from batchgauge.operators.standards import (
    ANCHOR_SECOND,
    HAS_TARGET,
    IS_COMPLETE,
    select_anchor_candidates,
)
from batchgauge.schemas import STATIONS
from batchgauge.session import prepare_lookup_table, materialize


def explain_matches(samples: DataFrame, records: DataFrame) -> DataFrame:
    """Report whether each record matches the sensor history at its anchor time and, if not, the first failed check."""
    anchor_keys = ["line_id", "station", "second"]
    with_anchor_time = records.select("*", *named_columns(second=ANCHOR_SECOND))

    stations = (
        {"station": f"'{station}'", "shown": clean_spec(f"{station}_norm_name")}
        for station in STATIONS
    )
    cells = build_spec_cells(samples).select(
        "line_id", "cell", "seconds", explode_variants(stations)
    )
    anchor_samples = (
        with_anchor_time.select(
            *anchor_keys, *named_columns(cell=floor_to("second", MINUTE))
        )
        .distinct()
        .join(cells, ["line_id", "station", "cell"])
        .filter(f"getbit(seconds, pmod(second, {MINUTE})) = 1")
        .selectExpr(*anchor_keys, "shown", "true AS is_sampled")
    )
    archived_lines = prepare_lookup_table(
        samples.select("line_id")
        .distinct()
        .selectExpr("line_id", "true AS is_archived")
    )
    selected_candidates = select_anchor_candidates(records).selectExpr(
        "station", "record.id", "true AS is_winner"
    )

    match_status = f"""CASE
        WHEN NOT {IS_COMPLETE} THEN 'incomplete'
        WHEN NOT {HAS_TARGET} THEN 'not_positive'
        WHEN is_archived IS NULL THEN 'line_not_archived'
        WHEN is_sampled IS NULL THEN 'no_sample'
        WHEN NOT shown <=> spec THEN 'spec_mismatch'
        WHEN is_winner IS NULL THEN 'outranked'
        ELSE 'anchored'
    END"""
    return (
        with_anchor_time.join(archived_lines, "line_id", "left")
        .join(anchor_samples, anchor_keys, "left")
        .join(selected_candidates, ["station", "id"], "left")
        .select(
            "station",
            "id",
            *named_columns(
                line_no="line_id",
                anchor_dt=from_epoch_second("second"),
                verdict=match_status,
            ),
        )
    )


def find_overlapping_records(records: DataFrame) -> DataFrame:
    """Find pairs of records that overlap in time on the same line and station, and compare their specs and targets.

    Two intervals overlap if and only if the later start lies within the other interval, so the join only produces
    overlapping pairs.
    """
    join_keys = ["station", "line_id"]
    intervals = records.filter("line_id IS NOT NULL AND start_time < end_time").select(
        *join_keys,
        *named_columns(
            first_second=epoch_second("start_time"),
            last_second=f"{epoch_second('end_time')} - 1",
            earlier="struct(start_time, id, end_time, spec, zl_standard, zk_standard)",
        ),
    )
    return (
        IntervalIndex(intervals, join_keys)
        .covering(
            intervals.selectExpr(
                *join_keys, "first_second AS second", "earlier AS later"
            )
        )
        .filter("first_second < second OR earlier.id < later.id")
        .select(
            "station",
            *named_columns(
                id_a="least(earlier.id, later.id)",
                id_b="greatest(earlier.id, later.id)",
                line_no="line_id",
                overlap_start="later.start_time",
                overlap_seconds=f"{epoch_second('least(earlier.end_time, later.end_time)')} - second",
                same_spec="earlier.spec <=> later.spec",
                same_targets="earlier.zl_standard <=> later.zl_standard AND earlier.zk_standard <=> later.zk_standard",
            ),
        )
    )


def build_target_history(front_standards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of targets per line and spec. Reverting to earlier targets starts a new version."""
    product_keys = ["line_no", "spec"]
    valid_records = front_standards.filter(
        f"{all_not_null('line_no', 'start_time')} AND spec <> '' AND std1 > 0 AND std2 > 0"
    )
    deduplicated = keep_first(
        valid_records,
        [*product_keys, "start_time"],
        ["end_time DESC NULLS LAST", "id DESC"],
    )
    versioned_records = number_runs(
        materialize(deduplicated.select(*product_keys, "start_time", "std1", "std2")),
        Series(product_keys, ["start_time"], month_of("start_time")),
        "version_no",
        "struct(std1, std2)",
    )
    versions = collapse_runs(
        versioned_records,
        product_keys,
        "version_no",
        "start_time",
        std1="min(std1)",
        std2="min(std2)",
        valid_from="min(start_time)",
        record_count="count(*)",
    )
    return versions.selectExpr(
        *product_keys,
        "CAST(version_no AS INT)",
        "std1",
        "std2",
        "valid_from",
        "next_start AS valid_to",
        "record_count",
    )
