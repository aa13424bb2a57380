"""Training data preparation for language models: cleaning, deduplication, mixing and tokenization.

Document operators read the columns ``doc_id`` (an integer) and ``text``; vector operators read ``vec_id``
and ``embedding``. Extra input columns have no effect, regardless of their names. When an operator adds columns
to its input, they overwrite any existing columns with the same name.
"""
