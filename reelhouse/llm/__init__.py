"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames. The modules of this package use
the general helpers of the library; nothing else in the library imports them.
"""
