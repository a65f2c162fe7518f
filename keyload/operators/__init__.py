"""DataFrame-to-DataFrame transformations for tables of any schema."""
