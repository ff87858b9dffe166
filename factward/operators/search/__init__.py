"""Nearest-neighbour search: exact, approximate (cluster-based index) and keyword-routed."""
