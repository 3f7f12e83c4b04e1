"""Feature selection methods."""
