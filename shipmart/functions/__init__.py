"""Column expressions: parsing of export text and row-level measures."""

from shipmart.functions.measures import (
    calendar_attributes,
    days_between,
    delay_days,
    hours_between,
    invoice_match_flag,
    invoice_match_status,
    on_time_delivery_flag,
    order_accuracy_flag,
    pack_time_hours,
    pick_time_hours,
    seconds_between,
    shipment_id,
    total_lead_time_days,
    transit_days,
    warehouse_processing_hours,
)
from shipmart.functions.parsing import (
    excel_serial_to_date,
    normalize_shipment_ref,
    parse_dotted_date,
    parse_dotted_timestamp,
    parse_mixed_date,
    parse_money,
    parse_number,
    strip_whitespace,
)

__all__ = [
    "calendar_attributes", "days_between", "delay_days", "excel_serial_to_date",
    "hours_between", "invoice_match_flag", "invoice_match_status", "normalize_shipment_ref",
    "on_time_delivery_flag", "order_accuracy_flag", "pack_time_hours", "parse_dotted_date",
    "parse_dotted_timestamp", "parse_mixed_date", "parse_money", "parse_number",
    "pick_time_hours", "seconds_between", "shipment_id", "strip_whitespace",
    "total_lead_time_days", "transit_days", "warehouse_processing_hours",
]
