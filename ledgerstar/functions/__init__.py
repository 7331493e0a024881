"""Column expressions shared by the queries; all built-in, none in Python."""

from ledgerstar.functions.kinds import fold_kind, fold_text, is_business, is_consumer, kind_class
from ledgerstar.functions.calendar import hour_of_day, parse_date_id, valid_date_id, valid_time
from ledgerstar.functions.geo import parse_lat, parse_lon
from ledgerstar.functions.classify import age_band, flow_type

__all__ = [
    "fold_kind", "fold_text", "is_business", "is_consumer", "kind_class",
    "hour_of_day", "parse_date_id", "valid_date_id", "valid_time",
    "parse_lat", "parse_lon", "age_band", "flow_type",
]
