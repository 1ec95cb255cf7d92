"""Clean raw text exports from the landing zone into typed, date-partitioned snapshots."""
