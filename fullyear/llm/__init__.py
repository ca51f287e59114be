"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Unless an operator specifies otherwise, a
documents DataFrame has an integer `doc_id` and a string `text`, and null text is treated as empty.
"""
