"""Operators that prepare a text corpus for training language models.

Documents have an integer `doc_id`, a `text` and a `source`; pages have an integer `page_id`, a
`url` and their `html`. Operators read only their required columns, so extra columns may have any
name. Nothing else in the library depends on this package.
"""
