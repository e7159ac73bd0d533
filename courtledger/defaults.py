"""Default job parameters."""

from datetime import datetime, timezone

# Names and ids of the four featured teams, and the season to extract for them.
FEATURED_TEAM_NAMES = (
    "Avrenholt Herons",
    "Korrowmere Lanterns",
    "Tessaquil Otters",
    "Pellundra Kites",
)
FEATURED_TEAM_IDS = (1, 14, 17, 24)
FEATURED_SEASON = 2023

# Models train on earlier seasons and predict this one.
FORECAST_SEASON = 2024

# Cutoff for splitting an archive into two loads: rows fetched at or after it go in the second.
SECOND_LOAD_START = datetime(2024, 2, 1, tzinfo=timezone.utc)
