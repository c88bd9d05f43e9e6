"""Column -> Column helpers: the per-field cleaning rules, all JVM-side."""

from cardflow.functions.cleaning import (
    abs_amount,
    blank_to_null,
    event_time,
    flag_chip,
    flag_error,
    flag_fraud,
    format_txn_date,
    hour_of_day,
    is_blank,
    parse_amount,
    parse_quote,
    state_or_unknown,
    strip_space,
)
