"""Readers and writers for inventory tables, named views, CSV snapshots and stored tables."""
