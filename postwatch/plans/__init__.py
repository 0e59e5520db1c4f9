"""Assembled jobs: metric feeds and the query functions of the library."""
