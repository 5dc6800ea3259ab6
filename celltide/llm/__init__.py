"""Operators that turn a text corpus into LLM training data. The rest of the library does not depend on them.

Documents are rows with `doc_id` and `text`; some operators also require `source`. Unless documented otherwise, each
row is a separate document even if its id is null or duplicated, null text is treated as empty, other columns are
ignored or passed through, and empty input produces empty output.
"""
