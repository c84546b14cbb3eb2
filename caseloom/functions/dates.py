"""Date arithmetic that doesn't depend on the session's time zone."""

SECONDS_PER_DAY = 86_400


def mean_date(total_days: str, count: str) -> str:
    """Compute the mean of ``count`` dates whose days since the Unix epoch sum to ``total_days``.

    The result is a timestamp without time zone, truncated to milliseconds toward the epoch. A sum in
    milliseconds would overflow at a few million dates, so this uses long division, one time unit at a time.
    """
    divisor = f"greatest({count}, 1)"
    remainder_seconds = f"({total_days} % {divisor} * {SECONDS_PER_DAY})"
    seconds = f"({total_days} div {divisor}) * {SECONDS_PER_DAY} + {remainder_seconds} div {divisor}"
    millis = (
        f"({seconds}) * 1000 + ({remainder_seconds} % {divisor} * 1000) div {divisor}"
    )
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + ({millis}) * INTERVAL '0.001' SECOND"


def days_from(reference_date: str, expr: str, dtype: str) -> str:
    """Count the days from ``reference_date`` to ``expr``, truncated toward zero and negative for earlier values."""
    if dtype == "date":
        return f"CAST(datediff({expr}, {reference_date}) AS bigint)"
    elapsed = f"CAST({expr} AS timestamp_ntz) - CAST({reference_date} AS timestamp_ntz)"
    return f"CAST(extract(DAY FROM {elapsed}) AS bigint)"
