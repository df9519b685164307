"""Readers and writers: landed feed pages and the stored tables."""
