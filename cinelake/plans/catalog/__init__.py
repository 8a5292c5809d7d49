"""Catalog preparation jobs: cleaning, title keys, roll-ups, the merged catalog and its reports."""
