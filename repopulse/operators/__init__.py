"""DataFrame -> DataFrame transformations of the feed's data."""
