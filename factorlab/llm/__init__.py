"""Operators that prepare text corpora for training language models.

Operators that annotate rows return the input row whole, in one struct column
``record``, beside their own columns. Extra input columns can therefore have
any name. A null text counts as an empty one.
"""
