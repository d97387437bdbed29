"""Readers for the three shapes tweets arrive in."""
