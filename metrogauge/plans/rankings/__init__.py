"""Jobs that assemble published rankings and link their metro names."""
