"""Jobs over a network folder: one analysis each, snapshots, and the full
report refresh."""
