"""Column rules shared by every job (see :mod:`leasehold.functions.rules`)."""

from leasehold.functions.contact import email_is_valid, normal_email, phone_digits, phone_is_valid
from leasehold.functions.documents import byte_values, decode_byte_list
from leasehold.functions.rules import (
    MONEY,
    blank_to_null,
    is_blank,
    is_money,
    money0,
    month_start,
    norm_label,
    norm_name,
    parse_date,
    parse_money,
    parse_receipt_time,
    sum_money,
)

__all__ = [
    "MONEY", "blank_to_null", "byte_values", "decode_byte_list", "email_is_valid", "is_blank",
    "is_money", "money0", "month_start", "norm_label", "norm_name", "normal_email", "parse_date",
    "parse_money", "parse_receipt_time", "phone_digits", "phone_is_valid", "sum_money",
]
