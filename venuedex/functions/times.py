"""UTC calendar periods of a timestamp, whatever the session's time zone."""


def utc_hour(timestamp: str) -> str:
    """The beginning of the clock hour, as a timestamp."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def utc_day(timestamp: str) -> str:
    """The day, as a date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_month(timestamp: str) -> str:
    """The first day of the month, as a date."""
    return f"trunc({utc_day(timestamp)}, 'MONTH')"
