"""DataFrame transformations that make up the reports."""
