"""Text preparation for language model training: filtering, deduplication, mixing and packing.

Document operators read the ``doc_id`` and ``text`` columns. Other columns pass through unless an
output column of the same name overwrites them. Null text is treated as empty.
"""
