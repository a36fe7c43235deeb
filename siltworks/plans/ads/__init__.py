"""Search advertising: raw JSON reports and listings, a daily mart, and spend analysis."""
