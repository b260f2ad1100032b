"""Models, reports, data-quality checks, loads and entry-point jobs."""
