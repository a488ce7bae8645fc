"""Line uptime analytics: stops, availability, changeovers and gauge flatlines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from batchgauge.functions.clock import (
    DAY,
    MINUTE,
    WEEK,
    epoch_second,
    floor_to,
    production_day,
    from_epoch_second,
)
from batchgauge.functions.signals import is_running
from batchgauge.functions.sql import (
    case_when,
    double_literal,
    explode_variants,
    named_columns,
)
from batchgauge.operators.ordered import (
    Series,
    collapse_runs,
    add_next_second_within,
    number_runs,
    lag_value,
    scan,
)
from batchgauge.operators.presence import (
    cell_exprs,
    merge_cells,
    build_moments,
    stretches,
)
from batchgauge.operators.timeline import STATION_KEY
from batchgauge.schemas import CHANNELS, STATION_SPEED, STATIONS
from batchgauge.session import (
    repartition_by_row_count,
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
)
from batchgauge.settings import DEFAULT_REPORT, ReportSettings

# A gap of more than this many seconds between rows starts a new recording session.
MAX_GAP_SECONDS = MINUTE

# A gauge has flatlined once its value has been constant for this many seconds.
MIN_FLATLINE_SECONDS = 2 * MINUTE


def find_stops(
    samples: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Return each station's idle intervals, with the cause and spec of the first row and the resume time."""
    cause_exprs = {f"{station}_cause": f"""CASE
            WHEN {is_running(station, settings.min_speed)} THEN NULL
            WHEN NOT status THEN 'machine_off'
            WHEN {STATION_SPEED[station]} <= {double_literal(settings.min_speed)} THEN 'slow'
            ELSE 'unknown'
        END""" for station in STATIONS}
    labels = {
        **cause_exprs,
        **{f"{station}_spec": f"{station}_norm_name" for station in STATIONS},
    }
    timed_df = samples.select("*", *named_columns(second=epoch_second("dt")))
    cells_df = merge_cells(
        timed_df.select(
            "line_id", *named_columns(**labels, **cell_exprs("second", MINUTE))
        )
    )
    station_exprs = (
        {"station": f"'{name}'", "cause": f"{name}_cause", "spec": f"{name}_spec"}
        for name in STATIONS
    )
    unpivoted_df = stretches(
        cells_df, list(labels), MINUTE, MAX_GAP_SECONDS, samples.count()
    ).select("*", explode_variants(station_exprs))
    # A minute containing any change is expanded to seconds, so there can be far more moments than cells.
    timeline_df, (moment_count,) = materialize_with_metrics(
        build_moments(unpivoted_df, STATION_KEY, MINUTE).drop("cells", *labels),
        "count(*)",
    )
    runs_df = number_runs(
        repartition_by_row_count(timeline_df, moment_count, *STATION_KEY, "block"),
        Series(STATION_KEY, ["second"], "block"),
        "episode",
        state="struct(cause IS NULL AS running, second, last_second)",
        continues=(
            f"{{before}}.running = {{here}}.running AND {{here}}.second - {{before}}.last_second <= {MAX_GAP_SECONDS}"
        ),
    )
    episodes_df = collapse_runs(
        runs_df,
        STATION_KEY,
        "episode",
        "second",
        opening="min(struct(second, cause, spec))",
        last_second="max(last_second)",
        row_count="sum(row_count)",
    )
    resume_second = (
        f"CASE WHEN next_start - last_second <= {MAX_GAP_SECONDS} THEN next_start END"
    )
    return episodes_df.filter("opening.cause IS NOT NULL").select(
        *STATION_KEY,
        *named_columns(
            first_dt=from_epoch_second("opening.second"),
            last_dt=from_epoch_second("last_second"),
            row_count="row_count",
            resumed_at=from_epoch_second(resume_second),
            stop_seconds=f"{resume_second} - opening.second",
            cause="opening.cause",
            spec="opening.spec",
        ),
    )


def compute_availability(
    samples: DataFrame, settings: ReportSettings = DEFAULT_REPORT
) -> DataFrame:
    """Compute running time, time in automatic mode, metres and speed attainment per line and production day.

    A row's duration is the time to the next row in its recording session. A session's last row counts as one second.
    """
    states_df = samples.select(
        "line_id",
        *named_columns(
            second=epoch_second("dt"),
            front_running=is_running("front", settings.min_speed),
            automatic="front_running AND control",
            speed=f"CASE WHEN {is_running('behind', settings.min_speed)} THEN line_velocity_real END",
            set_speed="CASE WHEN speed IS NOT NULL AND line_velocity_set > 0 THEN line_velocity_set END",
        ),
    ).distinct()

    def sum_duration_if(condition: str) -> str:
        return f"sum(if({condition}, duration, 0))"

    return (
        add_next_second_within(states_df, ["line_id"], MAX_GAP_SECONDS)
        .select("*", *named_columns(duration="coalesce(next_second - second, 1)"))
        .groupBy(
            "line_id",
            *named_columns(production_day=production_day(from_epoch_second("second"))),
        )
        .agg(
            *named_columns(
                observed_seconds="sum(duration)",
                front_running_seconds=sum_duration_if("front_running"),
                behind_running_seconds=sum_duration_if("speed IS NOT NULL"),
                auto_seconds=sum_duration_if("automatic"),
                availability=f"{sum_duration_if('speed IS NOT NULL')} / sum(duration)",
                metres=f"coalesce(sum(speed * duration), 0) / {MINUTE}",
                speed_attainment="sum(speed * duration) FILTER (WHERE set_speed > 0) / sum(set_speed * duration)",
            )
        )
    )


def find_flatlines(samples: DataFrame) -> DataFrame:
    """Return intervals of two minutes or more in which a channel is constant while the machine is on.

    A flatline covers at least one full clock minute, and every minute between its first and last is constant. A cheap
    aggregation finds the constant minutes, so only rows in those and the adjacent minutes need to be sorted.
    """
    timed_df = samples.select(
        "*",
        *named_columns(second=epoch_second("dt"), minute=floor_to("second", MINUTE)),
    )
    constant_channels_sql = ", ".join(
        f"CASE WHEN count({channel}) = count(*) AND min({channel}) = max({channel}) THEN '{channel}' END"
        for channel in CHANNELS
    )
    candidate_minutes_df = (
        timed_df.groupBy("line_id", "minute")
        .agg(
            *named_columns(
                always_on="bool_and(status <=> true)",
                channels=f"array({constant_channels_sql})",
            )
        )
        .filter("always_on")
        .selectExpr("line_id", "minute", "explode(channels) AS channel")
        .filter("channel IS NOT NULL")
        .selectExpr(
            "line_id",
            "channel",
            f"explode(array(minute - {MINUTE}, minute, minute + {MINUTE})) AS minute",
        )
        .distinct()
    )
    readings_df = (
        timed_df.join(prepare_lookup_table(candidate_minutes_df), ["line_id", "minute"])
        .select(
            "line_id",
            "channel",
            "second",
            *named_columns(
                value=f"CASE WHEN status THEN {case_when('channel', {name: name for name in CHANNELS})} END"
            ),
        )
        .distinct()
    )
    runs_df = number_runs(
        materialize(readings_df),
        Series(["line_id", "channel"], ["second"], floor_to("second", DAY)),
        "span",
        state="struct(second, value)",
        continues=f"{{before}}.value = {{here}}.value AND {{here}}.second - {{before}}.second <= {MAX_GAP_SECONDS}",
    )
    return (
        runs_df.groupBy("line_id", "channel", "span")
        .agg(
            *named_columns(
                first_dt=from_epoch_second("min(second)"),
                last_dt=from_epoch_second("max(second)"),
                row_count="count(*)",
                frozen_value="min(value)",
            )
        )
        .filter(f"last_dt >= first_dt + INTERVAL {MIN_FLATLINE_SECONDS} SECOND")
        .drop("span")
    )


def compute_changeover_times(
    behind_batches: DataFrame, max_duration: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Aggregate steady-state time lost between consecutive `behind` batches with different specs, per spec pair."""
    batches_df = materialize(
        behind_batches.select(
            "line_id",
            "spec",
            *named_columns(
                start=epoch_second("start_datetime"), end=epoch_second("end_datetime")
            ),
        )
    )
    # Lost times are whole seconds up to `max_duration`, which bounds the exact median's frequency table.
    return (
        scan(
            batches_df,
            Series(["line_id"], ["start"], floor_to("start", WEEK)),
            before=lag_value("struct(spec, end)"),
        )
        .select(
            "line_id",
            *named_columns(
                from_spec="before.spec", to_spec="spec", lost="start - before.end"
            ),
        )
        .filter(f"from_spec <> to_spec AND lost <= {int(max_duration.total_seconds())}")
        .groupBy("from_spec", "to_spec")
        .agg(
            *named_columns(
                changeover_count="count(*)",
                line_count="count(DISTINCT line_id)",
                total_seconds="sum(lost)",
                max_seconds="max(lost)",
                median_seconds="median(lost)",
            )
        )
    )
