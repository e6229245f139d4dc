"""Storage-agnostic DataFrame operators.

The operators share two common schemas:

* *examples* have a unique key, ``features`` (``array<double>``) and, for training, ``label`` (0 or 1);
* *scored* rows have ``score`` and ``label``, plus any columns identifying the model that scored them.
"""
