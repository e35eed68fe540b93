"""Operators that turn a raw text corpus into training data for a language model.

The input is a *documents* DataFrame with an integer `doc_id` column and a `text` column. Other columns pass through
unchanged, unless an operator overwrites one with an output column of the same name.
"""
