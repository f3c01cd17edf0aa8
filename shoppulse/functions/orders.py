"""Order record fields: amount check, exact amount, date and hour cut, phone mask."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Exact amounts: up to 29 whole digits and nine decimals. Longer ones cannot be added up exactly
# and are set aside.
AMOUNT_TYPE = "decimal(38,9)"
MORE_DECIMALS = r"\.[0-9]{9}0*[1-9]"

REASON_NO_ID = "no_id"
REASON_BAD_AMOUNT = "bad_amount"
REASON_LONG_AMOUNT = "long_amount"
REASON_BAD_CREATE_TIME = "bad_create_time"


def is_plain_decimal(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(PLAIN_DECIMAL), F.lit(False))


def exact_amount(text: Column) -> Column:
    """The plain decimal as an exact decimal; null when it is not one or too long."""
    return F.when(is_plain_decimal(text) & ~text.rlike(MORE_DECIMALS), F.trim(text).try_cast(AMOUNT_TYPE))


def has_space(text: Column) -> Column:
    return F.coalesce(F.instr(text, " ") > 0, F.lit(False))


def create_date(create_time: Column) -> Column:
    """Text before the first space; no zone conversion or validation."""
    return F.when(has_space(create_time), F.substring_index(create_time, " ", 1))


def create_hour(create_time: Column) -> Column:
    """Text after the first space up to the first colon (all of it when there is none)."""
    rest = F.substring(create_time, F.instr(create_time, " ") + 1, 1 << 30)
    return F.when(has_space(create_time), F.substring_index(rest, ":", 1))


def mask_phone(tel: Column) -> Column:
    """Characters 1-3, ****, characters 8-10, then the last one; null below 10 characters."""
    masked = F.concat(F.substring(tel, 1, 3), F.lit("****"), F.substring(tel, 8, 3),
                      F.substring(tel, -1, 1))
    return F.when(F.char_length(tel) >= 10, masked)


def reject_reason(order_id: Column, amount_text: Column, create_time: Column) -> Column:
    """First failed check of an order record, or null when it loads."""
    return (F.when(order_id.isNull(), F.lit(REASON_NO_ID))
            .when(~is_plain_decimal(amount_text), F.lit(REASON_BAD_AMOUNT))
            .when(exact_amount(amount_text).isNull(), F.lit(REASON_LONG_AMOUNT))
            .when(~has_space(create_time), F.lit(REASON_BAD_CREATE_TIME)))
