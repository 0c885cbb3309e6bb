"""Reports on lease volumes and package uptake by service version."""
