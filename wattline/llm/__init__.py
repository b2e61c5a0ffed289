"""Prepare text for language model training: filtering, deduplication, mixing and tokenization.

A **document** is a row with a `doc_id` and a `text`. Unless an operator states otherwise, null
text is treated as empty, duplicate rows are processed independently, and empty input produces
empty output. Other columns pass through, unless an output column of the same name replaces them.
"""
