"""DataFrame transformations for analysing the station network."""
