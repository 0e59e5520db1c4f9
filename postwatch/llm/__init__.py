"""Operators that prepare web text for training language models."""
