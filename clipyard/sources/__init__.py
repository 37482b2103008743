"""Readers for the site's raw tables, CSV deliveries and streaming feeds, and writers for job output."""
