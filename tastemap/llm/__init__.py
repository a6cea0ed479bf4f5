"""Text preprocessing for language-model training: cleaning, deduplication, search, formatting and encoding.

The operators take and return DataFrames. Nothing else in the library depends on this subpackage.
"""
