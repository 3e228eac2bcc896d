"""The registry that maps tracked coordinates to stations."""
