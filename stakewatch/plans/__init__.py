"""Analytics as DataFrame-to-DataFrame transformations. Nothing here writes to a table."""
