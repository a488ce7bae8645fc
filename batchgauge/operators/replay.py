"""Merge pending runs into the report in bulk, with the same result as merging them sequentially."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgauge.functions.clock import epoch_second, from_epoch_second
from batchgauge.functions.sql import named_columns, over
from batchgauge.operators.merge import CHANGES_REPORT, label_actions
from batchgauge.operators.recurrence import apply_recurrence
from batchgauge.operators.report import REPORT_KEY
from batchgauge.operators.resume import ReportState
from batchgauge.schemas import WRITTEN_REPORT_SCHEMA
from batchgauge.session import prepare_lookup_table

RUNS_PER_CHUNK = 2**18

_RUN_KEY = ["line_id", "run_id"]

# Sentinel timestamp for a missing checkpoint or row, earlier than any real epoch second.
_NO_CHECKPOINT_TIME = -(2**62)


def reconcile_runs(
    staged_df: DataFrame, state: ReportState, runs_per_chunk: int = RUNS_PER_CHUNK
) -> DataFrame:
    """Reduce conformed, deduplicated staged rows to one net `insert` or `update` per changed report row.

    Each column takes its latest non-null value. `inserted_run_id`, `last_run_id` and `update_count` record the row's
    change history. The staged rows are read three times.
    """
    return (
        label_actions(
            staged_df,
            prepare_lookup_table(
                _get_checkpoints_before_runs(staged_df, state, runs_per_chunk)
            ),
            _RUN_KEY,
        )
        .where(CHANGES_REPORT)
        .groupBy(*REPORT_KEY, "checkpoint_pk")
        .agg(
            *named_columns(
                inserted_run_id="min(run_id) FILTER (WHERE action = 'insert')",
                last_run_id="max(run_id)",
                update_count="count_if(action = 'update')",
                **latest_values(),
            )
        )
        .selectExpr("*", "if(inserted_run_id IS NULL, 'update', 'insert') AS action")
    )


def latest_values() -> dict[str, str]:
    """Return aggregate expressions for the latest non-null value, by `run_id`, of each written non-key column."""
    return {
        column: f"max_by({column}, CASE WHEN {column} IS NOT NULL THEN run_id END)"
        for column in WRITTEN_REPORT_SCHEMA
        if column not in REPORT_KEY
    }


def _get_checkpoints_before_runs(
    staged_df: DataFrame, state: ReportState, runs_per_chunk: int
) -> DataFrame:
    """Return the checkpoint timestamps before each run. Only a run's last two rows determine how they advance."""
    start_expr = epoch_second("behind_start_datetime")
    end_expr = epoch_second("behind_end_datetime")
    runs_df = (
        staged_df.select(
            *_RUN_KEY,
            *named_columns(
                start=start_expr,
                end=end_expr,
                place=f"row_number() {over(_RUN_KEY, ['behind_start_datetime DESC'])}",
            ),
        )
        .where("place <= 2")
        .groupBy(*_RUN_KEY)
        .agg(
            *named_columns(
                last_start="max(start)",
                last_end="max_by(end, start)",
                earlier_start=f"if(count(*) > 1, min(start), {_NO_CHECKPOINT_TIME})",
            )
        )
    )
    chunks_df = (
        runs_df.groupBy("line_id", *named_columns(chunk=f"run_id DIV {runs_per_chunk}"))
        .agg(
            *named_columns(
                runs="sort_array(collect_list(struct(run_id, earlier_start, last_start, last_end)))"
            )
        )
        .join(state.checkpoints, "line_id", "left")
    )

    initial_state_exprs = (
        f"coalesce({epoch_second(column)}, {_NO_CHECKPOINT_TIME})"
        for column in ("checkpoint_start", "checkpoint_end")
    )
    advance_udf = F.pandas_udf(
        _advance_checkpoints,
        "exit array<bigint>, starts array<bigint>, ends array<bigint>",
    )
    step = advance_udf(
        "entry", "runs.earlier_start", "runs.last_start", "runs.last_end"
    )
    return (
        apply_recurrence(
            chunks_df, ["line_id"], f"array({', '.join(initial_state_exprs)})", step
        )
        .selectExpr(
            "line_id",
            "checkpoint_pk",
            "inline(arrays_zip(runs.run_id, result.starts, result.ends))",
        )
        .select(
            *_RUN_KEY,
            "checkpoint_pk",
            *named_columns(
                checkpoint_start=from_epoch_second(
                    f"nullif(starts, {_NO_CHECKPOINT_TIME})"
                ),
                checkpoint_end=from_epoch_second(
                    f"nullif(ends, {_NO_CHECKPOINT_TIME})"
                ),
            ),
        )
    )


def _advance_checkpoints(
    entries: pd.Series,
    earlier_starts: pd.Series,
    last_starts: pd.Series,
    last_ends: pd.Series,
) -> pd.DataFrame:
    results = []
    for (checkpoint_start, checkpoint_end), *run_arrays in zip(
        entries, earlier_starts, last_starts, last_ends, strict=True
    ):
        starts, ends = [], []
        for earlier_start, last_start, last_end in zip(*run_arrays, strict=True):
            starts.append(checkpoint_start)
            ends.append(checkpoint_end)
            if last_start == checkpoint_start:
                checkpoint_end = max(checkpoint_end, last_end)
            elif earlier_start >= checkpoint_start or last_start >= max(
                checkpoint_start, checkpoint_end
            ):
                checkpoint_start = last_start
                checkpoint_end = last_end
        results.append(([checkpoint_start, checkpoint_end], starts, ends))
    return pd.DataFrame(results, columns=["exit", "starts", "ends"])
