"""Whole jobs and reports, and runners that apply them to a folder of tables."""
