"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Nothing else in the library depends on this package. Its operators take DataFrames, and ``queries``
applies each of them to the tables in an input directory.
"""
