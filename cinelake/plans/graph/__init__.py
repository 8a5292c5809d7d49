"""Co-actor graph jobs and their reference SQL."""
