"""Preparation of training text: archives, extraction, filters, near duplicates, mixing, packing."""
