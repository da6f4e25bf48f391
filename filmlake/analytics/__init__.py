"""Reports, data-quality checks, graph metrics and models computed from the catalogue."""
