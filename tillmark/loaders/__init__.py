"""Per-table load steps shared by batch and streaming jobs."""
