"""Stored page and details bookkeeping jobs and their reference SQL."""
