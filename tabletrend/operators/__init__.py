"""DataFrame transformations for turning pages into trend tables."""
