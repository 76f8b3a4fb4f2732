"""Generic, table-agnostic DataFrame transformations."""
