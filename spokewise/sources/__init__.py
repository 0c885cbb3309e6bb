"""Read the source tables, and store and publish results."""
