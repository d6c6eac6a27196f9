"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenisation.

Row-wise operators return their input with result columns appended, overwriting any input column
of the same name. An empty input produces an empty result.
No other part of the library depends on this package.
"""
