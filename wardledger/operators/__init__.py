"""DataFrame transformations that turn cells into reports, the panel and its statistics."""
