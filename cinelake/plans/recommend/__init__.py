"""Recommendation jobs: association rules and item-item collaborative filtering."""
