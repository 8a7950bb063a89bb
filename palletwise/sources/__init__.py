"""Readers of the raw tables and workbooks, and writers of the star schema."""
