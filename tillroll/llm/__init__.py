"""Text corpus preparation for language model training: cleaning, searching, mixing, sharding and tokenizing.

Operators read only the columns they explicitly reference, usually `doc_id` and `text`, so other columns may have any name.
"""
