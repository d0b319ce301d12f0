"""Column expressions for decoding, normalising and rendering feed records."""

from landfall.functions.records import (
    decode_customer_lines,
    decode_transactions,
    daily_file_date,
    date_format_kind,
    history_text,
    is_blank_record,
    normalized,
    raw_customer_fields,
    strip_one_cr,
    split_raw_customers,
    transaction_date,
)

__all__ = [
    "decode_customer_lines", "decode_transactions", "daily_file_date", "date_format_kind", "history_text",
    "is_blank_record", "normalized", "raw_customer_fields", "strip_one_cr",
    "split_raw_customers", "transaction_date",
]
