"""Readers and writers: raw tables, typed history, snapshots, pages and the indicator table."""
