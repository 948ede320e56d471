"""Readers that parse raw input files into tidy DataFrames."""
