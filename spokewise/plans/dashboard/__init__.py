"""Service dashboard datasets and the jobs that refresh them."""
