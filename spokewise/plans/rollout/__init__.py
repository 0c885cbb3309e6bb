"""Reports on contract conversion progress and remaining use of the legacy version."""
