"""Readers, writers and table publishing."""
