"""Jobs for area population and GDP, and the scorecard that combines all sources."""
