"""Lazy DataFrame operators over the canonical posts frame."""
