"""Data quality checks for manually entered source data. They report issues without modifying it."""
