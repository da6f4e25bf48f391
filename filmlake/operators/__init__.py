"""DataFrame-to-DataFrame transformations, independent of the lake's storage layer."""
