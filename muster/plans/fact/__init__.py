"""Build the fact table (one row per workout and member) from reports, roster and directories."""
