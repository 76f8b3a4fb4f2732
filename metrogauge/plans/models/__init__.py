"""Jobs that fit statistical models to the indicators."""
