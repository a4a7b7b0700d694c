"""Business logic as DataFrame transformations. Nothing in this package writes to the data lake."""
