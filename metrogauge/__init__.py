"""Regional economic indicators, reports and rankings as Spark jobs."""

__version__ = "0.1.0"
