"""Date defaults shared by the ad and landing queries."""

from datetime import date

# Default run date for the query entry points.
TODAY = date(2024, 4, 1)
# Platforms restate conversions for this many days, so the whole window is refetched.
LOOKBACK_DAYS = 90
