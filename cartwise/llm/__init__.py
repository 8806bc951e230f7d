"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and names the columns it needs;
other columns of its input are ignored or passed through untouched.  A null
text counts as an empty one unless an operator says otherwise.
"""
