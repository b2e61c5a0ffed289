"""Reusable DataFrame patterns that preserve parallelism under data skew."""
