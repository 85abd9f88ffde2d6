"""Column expressions shared by the jobs; all are native Spark expressions."""

from farebox.functions.expressions import (
    calendar_columns,
    elapsed_hours,
    elapsed_micros,
    elapsed_whole,
    epoch_micros,
    fingerprint_binary,
    fingerprint_hex,
    from_epoch_ms,
    from_epoch_seconds,
    json_double,
    json_int,
    minutes_crossed,
    payment_description,
    seconds_text,
    surrogate_key,
    utc_text_to_timestamp,
    whole_number,
    zone_label,
)
