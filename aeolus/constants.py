"""Names and defaults shared by every job."""

from datetime import datetime, timezone

# The seven observed measures, in storage order.
MEASURES = (
    "temperature_c",
    "precipitation_mm",
    "wind_speed_ms",
    "wind_direction_deg",
    "humidity_pct",
    "pressure_hpa",
    "cloud_cover_pct",
)

# The three forecast targets that models predict.
TARGETS = ("temperature_c", "precipitation_mm", "wind_speed_ms")

# Hourly provider array names, aligned with MEASURES.
HOURLY_ARRAYS = (
    "temperature_2m",
    "precipitation",
    "windspeed_10m",
    "winddirection_10m",
    "relative_humidity_2m",
    "surface_pressure",
    "cloud_cover",
)

# Ground-truth observation source and the backup current-conditions source.
TRUTH_SOURCE = "hourly_feed"
CURRENT_SOURCE = "current_feed"
FORECAST_SOURCE = "hourly_forecast"
ARCHIVE_SOURCE = "hourly_archive"

# Point-model provider ids and their short aliases; any other id is its own alias.
POINT_MODEL_ALIASES = {"pm-aix-025": "aix", "pm-rgn-seamless": "rgn"}

# Grid model name and its prediction labels.
GRID_MODEL = "gmx"
GRID_RAW = "gmx_raw"
GRID_CORRECTED = "gmx_corrected"
BASELINE_VERSION = "baseline_v0"
ENSEMBLE_VERSION = "ensemble"

# Stacking members, in feature order.
ENSEMBLE_MEMBERS = ("gmx_corrected", "gmx_raw", "aix_raw", "rgn_raw", "baseline_v0")

# Grid fields that are decoded, and the ones turned into measures directly.
GRID_FIELDS = ("t2m", "r2", "sp", "tp", "tcc", "u10", "v10")

# Scoring windows and champion rules.
REPORT_HOURS = 168
CHAMPION_HOURS = 336
COVERAGE_HOURS = 48
CHAMPION_MIN_SCORED = 10
CHAMPION_MIN_HORIZON = 24

# Variable -> (MAE column, count column) of the scoring table.
VARIABLE_SCORES = {
    "temperature_c": ("temp_mae", "temp_n"),
    "wind_speed_ms": ("wind_mae", "wind_n"),
    "precipitation_mm": ("precip_mae", "precip_n"),
}

# Alerting.
ALERT_COOLDOWN_SECONDS = 1800
ALERT_LIST_LIMIT = 50

# Grid cycles: 6-hourly runs published about 5 hours after their run time.
CYCLE_HOURS = 6
PUBLICATION_LAG_HOURS = 5
MAX_STEPS_BACK = 2

# Correction and ensemble training.
CORRECTION_MIN_PAIRS = 300
HOLDOUT_FRACTION = 0.2
MIN_HOLDOUT = 20
ENSEMBLE_MIN_SAMPLES = 100
RIDGE_ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0)

# The natural clock of the shipped tables: the end of the observed span.
DEFAULT_AS_OF = datetime(2025, 3, 23, 0, 0, tzinfo=timezone.utc)
