"""Text and CSV writers that never overwrite."""
