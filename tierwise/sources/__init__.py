"""Readers for the landed feed and the stored tables."""
