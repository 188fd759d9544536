"""DataFrame-to-DataFrame transformations of match, player and roster data."""
