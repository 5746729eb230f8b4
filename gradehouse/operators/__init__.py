"""DataFrame-to-DataFrame transformations, independent of the warehouse location."""
