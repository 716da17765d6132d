"""Default time zone, dates and times used by jobs.

Jobs never use the system clock to decide what to compute, so runs are reproducible.
"""

from datetime import date, datetime

LOCAL_TIMEZONE = "+08:00"
DEFAULT_BOARD_LIMIT = 8

SERVICE_DAY = date(2024, 1, 8)
LOCAL_QUERY_TIME = datetime(2024, 1, 8, 8, 0, 0)
LOCAL_DEADLINE = datetime(2024, 1, 8, 23, 0, 0)
REPORT_DAY = date(2024, 1, 29)
FORECAST_START = date(2024, 1, 22)

# Inclusive (start date, end date) ranges.
CALENDAR_YEAR = (date(2024, 1, 1), date(2024, 12, 31))
REPORT_MONTH = (date(2024, 1, 1), date(2024, 1, 31))
TIMETABLE_DAYS = (date(2024, 1, 6), date(2024, 1, 8))
