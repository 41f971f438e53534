"""Training-data operators: cleaning, scoring, deduplicating, mixing, packing and searching texts.

Each module holds one operator as functions from DataFrames to a DataFrame,
``jobs`` applies them to a folder of tables.  Texts are read whole, a null
text counts as an empty one, and columns an operator does not name are ignored.
"""
