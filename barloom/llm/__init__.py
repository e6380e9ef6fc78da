"""Text corpus preprocessing for language model training: scoring, deduplication, redaction, repair and packing.

Documents are rows with an integer `doc_id` and a `text` column. Every operator treats null text as
an empty string, processes each text in full, and ignores columns it does not reference. Nothing else
in the library depends on this package.
"""
