"""Operators that turn a raw text corpus into training data, one module each.

Every operator takes DataFrames and returns a DataFrame. Extra columns of the
input are ignored unless an operator says that it passes its rows on.
"""
