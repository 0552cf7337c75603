"""Readers: stored tables, landed API responses and the live paged API."""
