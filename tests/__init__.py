"""Tests for metrogauge."""
