"""Preparation of training text: cleaning, de-duplicating, labelling and encoding large document tables."""
