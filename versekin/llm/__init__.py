"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators read only the specified
columns, so other columns may have any name, and they always process the full text.
"""
