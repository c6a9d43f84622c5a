"""Admissions analyses over the history table, implemented as DataFrame transformations."""
