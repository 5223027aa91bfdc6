"""DataFrame transformations that implement the business logic without modifying stored tables."""
