"""Lazy DataFrame operators: counts, words, rankings and metric messages."""
