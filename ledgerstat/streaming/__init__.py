"""Structured Streaming versions of the legs table, rollups, snapshots and leaderboard."""
