"""Jobs for county employment and wage series."""
