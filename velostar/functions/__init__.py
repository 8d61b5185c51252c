"""Column-level functions: pure ``Column -> Column`` expressions that stay in the JVM."""

from velostar.functions.columns import flatten_records, pad_missing_columns, select_rename
from velostar.functions.dates import iso_instant, utc_date, written_date
from velostar.functions.geo import EARTH_RADIUS_M, haversine_m

__all__ = [
    "flatten_records",
    "pad_missing_columns",
    "select_rename",
    "iso_instant",
    "utc_date",
    "written_date",
    "EARTH_RADIUS_M",
    "haversine_m",
]
