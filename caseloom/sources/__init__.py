"""Input table discovery and loading."""
