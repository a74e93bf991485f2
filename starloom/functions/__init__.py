"""Column expressions used by the loads, the star build and the reports.

Every function here takes and returns a ``Column`` built from ``pyspark.sql.functions`` only, so
all conversions stay inside the JVM and whole-stage code generation; none needs a UDF.
"""

from starloom.functions.conversions import (
    code_text,
    flag_true,
    round_decimal,
    round_half_away_int,
    to_double,
    yes_no,
)
from starloom.functions.dates import (
    DATE_FORMATS,
    VISIT_TIME_FORMAT,
    date_key,
    day_of_week,
    instant_wall_clock,
    lenient_date,
    minutes_between,
    month_start,
    packed_date,
    parse_visit_time,
    trim_space,
    wall_clock_instant,
    wall_clock_seconds,
)
from starloom.functions.digests import row_digest
from starloom.functions.labels import device_brand, recode

__all__ = [
    "DATE_FORMATS",
    "VISIT_TIME_FORMAT",
    "code_text",
    "date_key",
    "day_of_week",
    "device_brand",
    "flag_true",
    "instant_wall_clock",
    "lenient_date",
    "minutes_between",
    "month_start",
    "packed_date",
    "parse_visit_time",
    "recode",
    "round_decimal",
    "round_half_away_int",
    "row_digest",
    "to_double",
    "trim_space",
    "wall_clock_instant",
    "wall_clock_seconds",
    "yes_no",
]
