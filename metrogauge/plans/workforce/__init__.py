"""Jobs that process the quarterly workforce panel."""
