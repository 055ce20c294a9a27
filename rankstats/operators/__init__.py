"""Reusable DataFrame steps: counting, ranking, sharding, rating statistics, approximations."""
