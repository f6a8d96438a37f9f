"""Column-level building blocks: rates, text, labels, JSON payloads, repair."""

from clickflow.functions.metadata import (
    computed_total,
    decode_metadata,
    encode_metadata,
    is_json_object,
    line_amount,
    metadata_state,
)
from clickflow.functions.repair import is_impossible, repaired_action
from clickflow.functions.text import (
    device_label,
    dollars,
    grouped_count,
    parse_percent,
    percent,
    safe_rate,
    seconds_between,
    severity,
    source_label,
    transition_label,
)

__all__ = [
    "computed_total",
    "decode_metadata",
    "encode_metadata",
    "device_label",
    "dollars",
    "grouped_count",
    "is_impossible",
    "is_json_object",
    "line_amount",
    "metadata_state",
    "parse_percent",
    "percent",
    "repaired_action",
    "safe_rate",
    "seconds_between",
    "severity",
    "source_label",
    "transition_label",
]
