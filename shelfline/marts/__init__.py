"""DataFrame transformations that build the nine cleaned tables (marts) and the shelf fact table."""
