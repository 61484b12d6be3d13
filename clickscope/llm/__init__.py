"""Preparation of language-model training data on Spark.

Cleaning, de-duplication, scoring, tokenising and packing of large document
tables.  Every operator takes and returns DataFrames; ``jobs`` reads the input
tables of a folder and applies the operators to them.
"""
