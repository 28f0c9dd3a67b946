"""Column expressions: geometry, zone-free clock arithmetic, text folding, validation."""

from geopulse.functions.clock import (
    WEEKDAY_NAMES,
    epoch_date,
    following_weekday_name,
    format_wall_clock,
    local_epoch_seconds,
    local_time,
    seconds_between,
    wall_clock_seconds,
    weekday_name,
)
from geopulse.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, haversine_km, in_range
from geopulse.functions.text import (
    fold_ascii,
    fold_lower_ascii,
    space_tokens,
    split_drop_trailing,
    strip_one_cr,
    tab_fields,
    tab_fields_drop_trailing,
)
from geopulse.functions.validate import (
    empty_to_null,
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_int,
    parse_long,
    parse_wall_clock,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "KM_PER_DEGREE",
    "WEEKDAY_NAMES",
    "empty_to_null",
    "epoch_date",
    "fold_ascii",
    "fold_lower_ascii",
    "following_weekday_name",
    "format_wall_clock",
    "haversine_km",
    "in_range",
    "is_decimal_text",
    "is_integer_text",
    "local_epoch_seconds",
    "local_time",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "parse_wall_clock",
    "seconds_between",
    "wall_clock_seconds",
    "space_tokens",
    "split_drop_trailing",
    "strip_one_cr",
    "tab_fields",
    "tab_fields_drop_trailing",
    "weekday_name",
]
