"""DataFrame transformations for each step of the payment cycle."""
