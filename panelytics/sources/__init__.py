"""Readers for raw tables, CSV files and workbooks, and writers for results."""
