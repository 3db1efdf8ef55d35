"""Operators that turn a raw text corpus into training data.

Each module holds one operator as a function of DataFrames with its own
parameters; ``jobs`` applies them to whole tables with production settings.
"""
