"""Roll-out metrics by employer and by company group."""
