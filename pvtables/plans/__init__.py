"""Reports and ready-to-run jobs."""
