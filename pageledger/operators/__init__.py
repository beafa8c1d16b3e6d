"""DataFrame-to-DataFrame transformations. Writing the output is left to the caller."""
