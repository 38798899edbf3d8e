"""Prepare language model training data from a text corpus.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless stated otherwise:

- Null text is treated as empty, and long text is never truncated.
- Null ids are preserved, and sort last wherever rows are ranked by id.
- Each row is a separate document, even if it duplicates another row.
- Empty input produces an empty result.
- Extra columns may have any names. Reports omit them, and filters pass them through unchanged.
"""
