"""Preparing text corpora for language-model training.

One module per operator; each takes and returns DataFrames and states in its
docstring what nulls, empty texts, ties and repeated rows give.
"""
