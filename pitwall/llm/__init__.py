"""Preparation of text corpora for language-model training.

One module per operation; each works on DataFrames of any size and is
imported by nothing else in the library.
"""
