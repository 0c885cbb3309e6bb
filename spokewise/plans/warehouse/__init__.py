"""Jobs that load, merge and store the tables used for reporting."""
