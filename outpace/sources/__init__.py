"""Readers and writers: the raw feeds, membership pages, CSV interchange and result tables."""
