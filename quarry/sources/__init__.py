"""Loaders: raw tables and text files in, typed DataFrames out."""
