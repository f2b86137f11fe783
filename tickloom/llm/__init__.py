"""Text preprocessing for language-model training: extraction, filtering, deduplication, redaction and packing.

Operators that pass columns through prefix their temporary columns with an underscore. An input column
with the same name does not affect the computation, but is dropped from the output.
"""
