"""Stored web pages containing smoking statistics."""
