"""Readers that turn source files into DataFrames of text or typed columns.

Whole-file formats (multi-line JSON and CSV, workbooks, archives) are not
splittable: they scale with the number of files, one task per file.
"""
