"""Column expressions shared by the operators: text keys, ratios, geometry."""

from furrow.functions.columns import (
    ACCENTED,
    PLAIN,
    clean_text,
    norm_name,
    norm_status,
    ratio,
    pct,
    season_of,
    month_start,
)
from furrow.functions.geo import haversine_km, EARTH_RADIUS_KM
