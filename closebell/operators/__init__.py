"""DataFrame transformations used by the load and maintenance jobs. None of them modifies a table."""
