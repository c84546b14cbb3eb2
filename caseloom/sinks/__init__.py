"""Atomic writers, so an interrupted or retried job never leaves a partially written table."""
