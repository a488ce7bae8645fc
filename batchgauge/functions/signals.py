"""Expressions that parse raw signals into typed values, product names and station running states."""

from __future__ import annotations

from batchgauge.functions.sql import double_literal, text
from batchgauge.schemas import STATION_SPEED

# A signal's type is inferred from a substring of its column name.
_SIGNAL_SUBSTRINGS_BY_COLUMN = {
    "text_value": ("norm",),
    "number_value": ("zl_", "zk_", "velocity"),
    "flag_value": ("control", "status"),
}
VALUE_COLUMNS = tuple(_SIGNAL_SUBSTRINGS_BY_COLUMN)

_JSON_WHITESPACE = " \t\r\n"
_JSON_NUMBER = r"\A[ \t\r\n]*-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?[ \t\r\n]*\z"


def value_column(signal: str) -> str:
    """Return the name of the typed value column that stores a signal."""
    for column, substrings in _SIGNAL_SUBSTRINGS_BY_COLUMN.items():
        if any(substring in signal for substring in substrings):
            return column
    raise ValueError(f"No value type is known for the signal {signal!r}")


def uses_value_column(column: str, signal: str) -> str:
    """Check whether the signal named by the expression `signal` belongs in the given typed value column."""
    return (
        "("
        + " OR ".join(
            f"contains({signal}, '{substring}')"
            for substring in _SIGNAL_SUBSTRINGS_BY_COLUMN[column]
        )
        + ")"
    )


def parse_json_with_sentinel(json_text: str) -> str:
    """Parse the text as the first element of a variant array, with its hash appended as a sentinel.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the second element only
    if the text is exactly one complete value, which `is_valid_json` checks.
    """
    return f"try_parse_json(concat('[', {json_text}, ',', xxhash64({json_text}), ']'))"


def is_valid_json(parsed: str, json_text: str) -> str:
    """Check whether the text passed to `parse_json_with_sentinel` is exactly one standard JSON value; never null."""
    return f"(try_variant_get({parsed}, '$[1]', 'bigint') <=> xxhash64({json_text}))"


def typed_variant(value: str, signal: str) -> dict[str, str]:
    """Split a variant into the three typed value columns. Types are not coerced: a quoted number is not numeric."""
    value_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    return _mask_by_signal_type(
        signal,
        text_value=f"CASE WHEN {value_type} = 'STRING' THEN CAST({value} AS STRING) END",
        number_value=f"CASE WHEN {value_type} IN ('BIGINT', 'DECIMAL', 'DOUBLE') THEN CAST({value} AS DOUBLE) END",
        flag_value=f"CASE WHEN {value_type} = 'BOOLEAN' THEN CAST({value} AS BOOLEAN) END",
    )


def typed_json(json_text: str, signal: str) -> dict[str, str]:
    """Split JSON text into the same columns as `typed_variant`. Only strings need the JSON parser."""
    trimmed = f"btrim({json_text}, {text(_JSON_WHITESPACE)})"
    parsed = parse_json_with_sentinel(json_text)
    is_string = f"""startswith({trimmed}, '"') AND {is_valid_json(parsed, json_text)}"""
    return _mask_by_signal_type(
        signal,
        text_value=f"CASE WHEN {is_string} THEN try_variant_get({parsed}, '$[0]', 'string') END",
        number_value=f"CASE WHEN {json_text} RLIKE {text(_JSON_NUMBER)} THEN CAST({json_text} AS DOUBLE) END",
        flag_value=f"CASE {trimmed} WHEN 'true' THEN true WHEN 'false' THEN false END",
    )


def _mask_by_signal_type(signal: str, **values: str) -> dict[str, str]:
    return {
        column: f"CASE WHEN {uses_value_column(column, signal)} THEN {value} END"
        for column, value in values.items()
    }


def clean_spec(spec: str, pattern: str | None = None) -> str:
    """Return a spec's product name: null if the spec is empty or contains a line feed, otherwise the spec unchanged.

    If `pattern` is given, return its first capture group instead, or null if it does not match.
    """
    if pattern is not None:
        return f"nullif(regexp_extract({spec}, {text(pattern)}, 1), '')"
    return f"CASE WHEN {spec} <> '' AND NOT contains({spec}, '\\n') THEN {spec} END"


def is_running(station: str, min_speed: float) -> str:
    """Check whether the machine is on and the station's speed exceeds `min_speed`; never null."""
    return f"((status AND {STATION_SPEED[station]} > {double_literal(min_speed)}) <=> true)"
