"""Small stored tables with values made up for a test."""

from datetime import datetime, timedelta, timezone

PREDICTIONS = (
    "created_at timestamp, valid_time timestamp, location_id string, horizon_hours int, temperature_c double, "
    "precipitation_mm double, wind_speed_ms double, model_version string"
)
OBSERVATIONS = (
    "time timestamp, location_id string, source string, temperature_c double, precipitation_mm double, wind_speed_ms double, "
    "wind_direction_deg double, humidity_pct double, pressure_hpa double, cloud_cover_pct double"
)


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, tzinfo=timezone.utc) + timedelta(hours=hour)


def prediction(created: datetime, horizon: int, model: str, temperature: float | None):
    return (created, created + timedelta(hours=horizon), "here", horizon, temperature, None, None, model)


def observation(time: datetime, temperature: float | None, source: str = "hourly_feed"):
    return (time, "here", source, temperature, *[None] * 6)
