"""Readers of raw tables, archives, CSV members, URLs and documents."""
