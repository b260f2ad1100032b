"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames; ``jobs`` applies them to a
folder of raw tables.
"""
