"""Readers for inbox text objects and the wide store export."""
