"""Preparation of training text: language, duplicates, contamination, mixing, sharding and more."""
