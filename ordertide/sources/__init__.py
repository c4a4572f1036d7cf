"""Readers and writers for the change feed, topics, collections and warehouse."""
