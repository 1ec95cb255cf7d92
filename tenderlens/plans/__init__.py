"""Multi-step jobs: the weekly pipeline and maintenance of historical data."""
