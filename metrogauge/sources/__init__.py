"""Read inputs into typed tables and write results."""
