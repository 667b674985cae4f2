"""Operators for preparing language-model training text, each on Spark DataFrames."""
