"""End-to-end jobs that read tables from the given paths and write their results."""
