"""Row-level and window column expressions."""
