"""DataFrame transformations over messages, consumer positions and orders."""
