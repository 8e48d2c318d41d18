"""DataFrame -> DataFrame jobs: metrics, segments, replay, lateness, lookups."""
