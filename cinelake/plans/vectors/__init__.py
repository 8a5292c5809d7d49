"""Film text vector jobs and their reference SQL."""
