"""Generate a small synthetic plant dataset that exercises boundary conditions.

Batches span multiple days, including days with no data. Specs change briefly within buckets, target records nest and
expire across midnight, and payload slices and stored batches overlap across weeks and months. The malformed payloads
are also synthetic.
"""

from __future__ import annotations

import json
import random
from itertools import count

from batchgauge.functions.clock import DAY, HOUR
from batchgauge.schemas import (
    CHANNELS,
    COUNT_COLUMNS,
    STAT_COLUMNS,
    SIGNALS,
    TRIAL_TABLES,
)
from tests.builders import at, batch, make_payload, sample, make_standard

TARGETS = {
    "A": (2.0, 300.0),
    "B": (2.5, 400.0),
    "a ": (3.0, 399.5),
    "größer": (1.5, 480.0),
}
EDGE_CASE_SPECS = (None, "", "A\n")
EDGE_CASE_VALUES = (None, "1.5", True, 1, [], {"q": 1}, "", 3e2)
MALFORMED_PAYLOADS = (
    None,
    "",
    "busy",
    '{"Result":{}}',
    '{"Result":null}',
    '{"Result":{"x":null}}',
    '{"Result":{}} x',
)

ARCHIVE_LINES = (1, 2, 3)
PAYLOAD_LINE = 4
FEED_LINE = 5
STAGED_LINES = (6, 7, 8)

# Recording sessions as (start second, duration): across midnight, in a DST gap, and after days with no data.
SESSIONS = (
    (-2400, 4000),
    (2 * HOUR - 300, 1500),
    (DAY - 205, 400),
    (3 * DAY + 50, 30),
    (20 * DAY - 1300, 3000),
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables. The trial tables contain the same history as the archive."""
    rng = random.Random(seed)
    lines = (*ARCHIVE_LINES, PAYLOAD_LINE, FEED_LINE, *STAGED_LINES)
    tables = {
        "line_catalog": [
            {"line_id": line, "line_code": f"L{line}"} for line in (*lines, 9)
        ],
        "tag_catalog": [
            {"tag": f"L{line}.{signal}", "line_code": f"L{line}", "column_name": signal}
            for line in (*lines, 99)
            for signal in SIGNALS
        ],
    }
    history = {
        line: _generate_history(rng, line)
        for line in (*ARCHIVE_LINES, PAYLOAD_LINE, FEED_LINE)
    }
    samples = [row for line in ARCHIVE_LINES for row in history[line]]
    tables["sensor_samples"] = (
        rng.sample(samples, len(samples)) + rng.sample(samples, 300) + samples[:1] * 500
    )
    tables["tag_payloads"] = _generate_payloads(rng, history[PAYLOAD_LINE])
    tables["tag_readings"] = _generate_readings(rng, history[FEED_LINE])
    for station in ("front", "behind"):
        tables[f"{station}_standards"] = _standards(rng, station, history)

    primary_keys = count(100, 7)
    recent = [
        {**_generate_report_row(rng, line, -2100), "behind_end_datetime": at(-2000)}
        for line in (1, 2, PAYLOAD_LINE)
    ]
    older = [
        row
        for line in (1, *STAGED_LINES[:2])
        for row in _generate_report_rows(rng, line, 90)
    ]
    tables["batch_reports"] = [
        {**row, "pk": (pk := next(primary_keys)), "id": f"row-{pk}"}
        for row in older + recent
    ]
    tables["legacy_reports"] = tables["batch_reports"][:40]
    tables["staged_reports"] = _generate_staged_reports(rng, tables["batch_reports"])
    return tables | {
        trial_name: tables[name] for name, trial_name in TRIAL_TABLES.items()
    }


def _generate_history(rng: random.Random, line: int) -> list[dict]:
    """Generate sensor samples for a line. Line 1 never changes spec, so it has one batch spanning all sessions."""
    rows = []
    spec = "A"
    prev_spec = "A"
    changed_at = -DAY
    mean_shift = 0.0
    stopped_until = -DAY
    stuck_until = -DAY
    for start, duration in SESSIONS:
        for second in range(start, start + duration, {1: 5, 2: 1, 3: 3}.get(line, 4)):
            if line > 1 and second > changed_at + 700 and rng.random() < 0.004:
                prev_spec = spec
                spec = rng.choice([*TARGETS, *TARGETS, *EDGE_CASE_SPECS])
                changed_at = second
            if rng.random() < 0.006:
                mean_shift = rng.choice((0, 0, 0.5, -1.25, 1.5))
            if rng.random() < 0.002:
                stopped_until = second + rng.choice((3, 40, 130))
            if rng.random() < 0.002 or second == -60:
                stuck_until = second + rng.choice((119, 121, 200))
            specs = {
                "front": spec,
                "behind": spec if second > changed_at + 95 else prev_spec,
            }
            if line > 1 and rng.random() < 0.0004:
                specs[rng.choice(list(specs))] = "flicker"

            values = {f"{station}_norm_name": name for station, name in specs.items()}
            for channel in CHANNELS:
                weight, width = TARGETS.get(
                    specs[channel.partition("_")[0]], TARGETS["A"]
                )
                noise = (
                    0
                    if second < stuck_until
                    else round(4 * rng.gauss(3 * mean_shift, 2)) / 4
                )
                value = (
                    weight * (1 + noise / 128) if "_zl_" in channel else width + noise
                )
                values[channel] = rng.choices((value, None, 0.0), (400, 2, 1))[0]
            values["status"] = None if rng.random() < 0.002 else second >= stopped_until
            values["control"] = rng.choices((True, False, None), (1, 8, 1))[0]
            values["top_extruder_velocity"] = rng.choices(
                (30.0, 31.5, 5.0, None), (200, 200, 1, 1)
            )[0]
            values["line_velocity_real"] = rng.choices(
                (20.0, 21.25, 5.0, None), (200, 200, 1, 1)
            )[0]
            values["line_velocity_set"] = rng.choices((21.0, 0.0, None), (50, 1, 1))[0]
            if rng.random() > 0.02:
                rows.append(
                    {**sample(second, line_id=line, **values), "second": second}
                )
    return rows


def _standards(
    rng: random.Random, station: str, history: dict[int, list[dict]]
) -> list[dict]:
    records = []
    for line, rows in history.items():
        for row in rng.sample(rows, 12) + rows[:1]:
            spec = row[f"{station}_norm_name"]
            weight, width = TARGETS.get(spec, TARGETS["A"])
            for _ in range(rng.choice((1, 1, 3))):
                duration = rng.choice((0, 45, 600, 600, 3000, 2 * DAY, 900 * DAY, -100))
                start = (
                    row["second"]
                    - (duration if station == "behind" else 0)
                    + rng.choice((0, 0, 0, 1))
                )
                target_width = rng.choice((width, width, width + 0.5, width + 1, 0.0))
                values = {"std1": weight, "std2": target_width, "spec": spec}
                record = make_standard(
                    f"{rng.getrandbits(32):08x}",
                    start,
                    row["second"] + duration,
                    line_no=line,
                    **values,
                )
                if rng.random() < 0.1:
                    record[
                        rng.choice(
                            (
                                "line_no",
                                "start_time",
                                "end_time",
                                "std1",
                                "std2",
                                "spec",
                            )
                        )
                    ] = None
                records.append(record)
    return records


def _generate_entries(
    rng: random.Random, rows: list[dict]
) -> list[tuple[str, int, object]]:
    """Generate (tag, second, value) entries for most signal changes, with occasional invalid values and unknown tags."""
    entries, last_values = [], {}
    for row in rows:
        for signal in SIGNALS:
            if row[signal] != last_values.get(signal) and rng.random() < 0.7:
                last_values[signal] = (
                    row[signal] if rng.random() < 0.98 else rng.choice(EDGE_CASE_VALUES)
                )
                entries.append(
                    (f"L{row['line_id']}.{signal}", row["second"], last_values[signal])
                )
        if rng.random() < 0.005:
            entries.append((rng.choice(("stray", "L99.status")), row["second"], True))
    return entries


def _generate_payloads(rng: random.Random, rows: list[dict]) -> list[dict]:
    entries, slices = _generate_entries(rng, rows), []
    for session_start, duration in SESSIONS:
        for start in range(session_start, session_start + duration, 700):
            end = start + rng.choice((699, 699, 699, 1000, 650))
            for sample_fraction in rng.choice(((1,), (1,), (1, 0.1))):
                result = {}
                for tag, second, value in entries:
                    if (
                        start - 5 <= second <= end + 5
                        and rng.random() < sample_fraction
                    ):
                        fetched_value = (
                            rng.choice((value, value, None))
                            if sample_fraction < 1
                            else value
                        )
                        result.setdefault(tag, {})[
                            f"{at(second):%Y/%m/%d %H:%M:%S}"
                        ] = fetched_value
                result.setdefault("L4.status", {}).update(
                    {"2022/02/30 00:00:00": True, "2022/3/13 1:00:00": True}
                )
                slices.append(
                    ("L4", start, end, json.dumps({"Code": 0, "Result": result}))
                )
    slices += [
        ("L4", 1500 + 400 * n, 2500 + 400 * n, text)
        for n, text in enumerate(MALFORMED_PAYLOADS)
    ]
    slices += [
        ("l4", 0, 10, "{}"),
        ("L4", 10, 9, "{}"),
        ("L4", 0, 12 * HOUR, "{}"),
        ("L6", 0, 10, "busy"),
    ]
    return [
        make_payload(n, start, end, text, line)
        for n, (line, start, end, text) in enumerate(slices)
    ][::-1]


def _generate_readings(rng: random.Random, rows: list[dict]) -> list[dict]:
    entries = [
        (tag, second, json.dumps(value))
        for tag, second, value in _generate_entries(rng, rows)
    ]
    corrections = (None, "null", " 2.5e0 ", "01", '"A" x', "tru")
    entries += [
        (tag, second, rng.choice((text, *corrections)))
        for tag, second, text in rng.sample(entries, 150)
    ]
    delays = rng.choices(
        (0, 60, 61, 600, 601, 2 * DAY, -2), (300, 1, 3, 1, 1, 1, 1), k=len(entries)
    )
    readings = [
        {
            "reading_id": n,
            "tag": tag,
            "dt": at(second),
            "raw_value": text,
            "received_at": at(second + delay),
        }
        for n, ((tag, second, text), delay) in enumerate(
            zip(entries, delays, strict=True)
        )
    ]
    return rng.sample(readings, len(readings))


def _generate_report_row(rng: random.Random, line: int, start: int) -> dict:
    spec = rng.choice(("A", "A", "B", "größer", "", None))
    row = {
        **batch(start, start + rng.choice((600, HOUR, DAY, 3 * DAY)), line),
        **{column: round(rng.gauss(1, 0.6), 4) for column in STAT_COLUMNS},
        **{
            column: 6 if "valid" in column else rng.choices((2, 0), (99, 1))[0]
            for column in COUNT_COLUMNS
        },
        "behind_zk_standard": rng.choice((399.0, 400.0)),
        "front_start_datetime": at(start - rng.choice((60, 2 * HOUR))),
        "front_norm_name": rng.choice((spec, spec, "B")),
        "behind_norm_name": spec,
        "front_count": rng.choice((0, 50, 70)),
        "control_rate": rng.choice((0.0, 0.5, 0.9)),
    }
    return {
        name: None if name != "line_id" and rng.random() < 0.03 else value
        for name, value in row.items()
    }


def _generate_report_rows(rng: random.Random, line: int, num_rows: int) -> list[dict]:
    starts = sorted(
        -DAY * rng.randrange(1, 150) + rng.choice((0, 0, 600, 8 * HOUR + 1800))
        for _ in range(num_rows)
    )
    report = [_generate_report_row(rng, line, start) for start in starts]
    report[3] |= batch(starts[3], starts[3] - 10, line)
    report[10] |= batch(starts[10], starts[10] + 70 * DAY, line)
    return report


def _generate_staged_reports(rng: random.Random, reports: list[dict]) -> list[dict]:
    staged = []
    for line in STAGED_LINES:
        line_rows = [row for row in reports if row["line_id"] == line]
        dated_rows = [
            row
            for row in line_rows
            if row["behind_start_datetime"] and row["behind_end_datetime"]
        ]
        resume_at = (
            int((dated_rows[-1]["behind_start_datetime"] - at(0)).total_seconds())
            if dated_rows
            else 2 * HOUR + 600
        )
        for run in range(12):
            for batch_offset in rng.sample(
                range(run - 2, run + 2), rng.choice((1, 1, 2, 4))
            ):
                start = resume_at + 900 * batch_offset
                row = _generate_report_row(rng, line, start)
                row |= batch(start, start + rng.choice((300, 900, 2000, 4 * DAY)), line)
                row[rng.choice(STAT_COLUMNS)] = rng.choice(
                    (float("nan"), float("-inf"), 1e39)
                )
                row[rng.choice(COUNT_COLUMNS)] = 2**31
                staged += [
                    {**row, "run_id": 3 * run, "behind_batch": batch_offset}
                ] * rng.choice((1, 1, 2))
    return rng.sample(staged, len(staged))
