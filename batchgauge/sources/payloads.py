"""Validate and decode historian responses: `{"Result": {tag: {"yyyy/MM/dd HH:mm:ss": value}}}`."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from batchgauge.functions.clock import interval, parse_historian_time
from batchgauge.functions.signals import (
    VALUE_COLUMNS,
    is_valid_json,
    parse_json_with_sentinel,
    typed_variant,
)
from batchgauge.functions.sql import named_columns
from batchgauge.session import materialize
from batchgauge.sources.quarantine import Quarantine

SLICE_LENGTH = timedelta(hours=12)
PAYLOAD_HEADER = ("payload_id", "line_code", "slice_start", "slice_end")
IS_VALID_PAYLOAD = "verdict IN ('ok', 'empty')"
IS_DOCUMENT = "is_json AND entry_count IS NOT NULL"


def parse_json_documents(payloads: DataFrame) -> DataFrame:
    """Add whether each `payload` `is_json` and, if it has the right shape, its `tags` and its `entry_count`."""
    return payloads.select(
        "*", *named_columns(sealed=parse_json_with_sentinel("payload"))
    ).select(
        "*",
        *named_columns(
            is_json=is_valid_json("sealed", "payload"),
            tags="try_variant_get(sealed, '$[0].Result', 'map<string, map<string, variant>>')",
            # A member that is no object reads as null, which makes the count of entries null.
            entry_count="aggregate(map_values(tags), 0L, (total, entries) -> total + array_size(map_keys(entries)))",
        ),
    )


def parse_payloads(payloads: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per payload, with its `line_id` and `verdict`, from a single parse.

    Good payloads, `ok` or `empty`, have their content in `tags` and its size in `tag_count` and `entry_count`.
    The others, `unknown_line`, `bad_slice`, `not_json` or `bad_shape`, keep their text in `payload`.
    """
    line_ids = lines.groupBy("line_code").agg(*named_columns(line_id="min(line_id)"))
    verdict = f"""CASE
        WHEN line_id IS NULL THEN 'unknown_line'
        WHEN slice_end < slice_start OR slice_end >= slice_start + {interval(SLICE_LENGTH)} THEN 'bad_slice'
        WHEN NOT is_json THEN 'not_json'
        WHEN entry_count IS NULL THEN 'bad_shape'
        WHEN entry_count = 0 THEN 'empty'
        ELSE 'ok'
    END"""
    return (
        parse_json_documents(payloads.join(line_ids, "line_code", "left"))
        .select("*", *named_columns(verdict=verdict))
        .select(
            *PAYLOAD_HEADER,
            "line_id",
            "verdict",
            *named_columns(
                tag_count=f"CASE WHEN {IS_VALID_PAYLOAD} THEN CAST(size(tags) AS BIGINT) END",
                entry_count=f"CASE WHEN {IS_VALID_PAYLOAD} THEN entry_count END",
                tags=f"CASE WHEN {IS_VALID_PAYLOAD} THEN tags END",
                payload=f"CASE WHEN NOT {IS_VALID_PAYLOAD} THEN payload END",
            ),
        )
    )


def decode_payloads(parsed: DataFrame, tags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From `parse_payloads` to the payloads with their verdicts, and their entries. Both come from one stored pass.

    An entry has its signal, its time and a verdict of its own. `ok` entries have a typed value; `unknown_tag`,
    `bad_time` and `off_slice` ones only their `raw_value`.
    """
    verdict = """CASE
        WHEN time_text IS NULL THEN NULL
        WHEN column_name IS NULL THEN 'unknown_tag'
        WHEN dt IS NULL THEN 'bad_time'
        WHEN dt < slice_start OR dt > slice_end THEN 'off_slice'
        ELSE 'ok'
    END"""
    # Behind a generator, the parse is not copied into every branch of the verdict.
    parsed_once = f"explode(array({parse_historian_time('time_text')}))"
    typed = typed_variant("value", "column_name")
    header = [*PAYLOAD_HEADER, "line_id"]
    # Every payload keeps at least one row, and only its first row has the payload's own verdict.
    decoded = materialize(
        parsed.selectExpr(
            *header,
            "verdict",
            "payload",
            "posexplode_outer(tags) AS (tag_no, tag, entries)",
        )
        .join(
            tags.select("tag", "line_code", "column_name"), ["tag", "line_code"], "left"
        )
        .selectExpr(
            "* EXCEPT (entries)",
            "posexplode_outer(entries) AS (entry_no, time_text, value)",
        )
        .selectExpr(
            "* EXCEPT (verdict)",
            "if(tag_no > 0 OR entry_no > 0, NULL, verdict) AS payload_verdict",
        )
        .select("*", *named_columns(dt=parsed_once))
        .select(
            "*",
            *named_columns(
                verdict=verdict,
                raw_value="CASE WHEN verdict <> 'ok' THEN to_json(value) END",
            ),
        )
        .select(
            "*",
            *named_columns(
                **{
                    name: f"CASE WHEN verdict = 'ok' THEN {value} END"
                    for name, value in typed.items()
                }
            ),
        )
        .drop("value", "tag_no", "entry_no")
    )
    return (
        decoded.filter("payload_verdict IS NOT NULL").selectExpr(
            *header, "payload_verdict AS verdict", "payload"
        ),
        decoded.filter("verdict IS NOT NULL").drop("payload_verdict", "payload"),
    )


def extract_readings(entries: DataFrame) -> DataFrame:
    """The entries that could be placed. Of those for one tag and second, the largest `payload_id` counts."""
    return entries.filter("verdict = 'ok'").select(
        "tag", "dt", "payload_id", "line_id", "column_name", *VALUE_COLUMNS
    )


def build_quarantine_jobs(
    parsed: DataFrame, entries: DataFrame, quarantine: Quarantine
) -> list[Callable[[], None]]:
    """Jobs for `alongside` that set aside the rejected payloads and entries."""
    return [
        lambda: quarantine.add("payloads", get_rejected_payloads(parsed)),
        lambda: quarantine.add("entries", get_rejected_entries(entries)),
    ]


def get_rejected_payloads(parsed: DataFrame) -> DataFrame:
    """Payloads that cannot be decoded, with their text."""
    return parsed.filter(f"NOT {IS_VALID_PAYLOAD}").select(
        *PAYLOAD_HEADER, "verdict", "payload"
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    """Entries that cannot be placed, with their value as JSON."""
    return entries.filter("verdict <> 'ok'").select(
        *PAYLOAD_HEADER, "tag", "time_text", "verdict", "raw_value"
    )
