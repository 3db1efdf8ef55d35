"""Reading delivered sources and storing layer tables."""
