"""File sink jobs."""
