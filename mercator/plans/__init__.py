"""The jobs: typed tables, reports, analyses and data-quality checks."""
