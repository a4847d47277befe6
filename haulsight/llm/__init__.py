"""Text corpus preprocessing for language model training.

Document operators read the columns `doc_id` (an integer) and `text`; a few also read `lang` and `source`.
Unless an operator documents otherwise:

- Every row is a document, so a repeated row is a duplicate of the first. Ids may be null or non-unique.
- Null text is treated as empty. Texts are always processed whole, so a task's longest text must fit in memory.
- Other columns are ignored, regardless of name. An added column overwrites any existing column with that name.
- Empty input produces an empty result with the usual schema.
"""
