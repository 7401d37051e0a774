"""Preparation of text corpora for language-model training: filtering, de-duplication, extraction and packing.

Every operator takes DataFrames and returns a DataFrame.  Operators that work
on documents read the column ``text`` and put the columns that the caller
wants to keep into one struct column ``doc``, so that no name of the input can
clash with a name of the result.
"""
