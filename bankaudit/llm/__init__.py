"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with an integer `doc_id` and a `text` column. Unless an operator documents otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD. Texts are not truncated.
- Every input row produces its own result, even if its id is null or duplicated. Empty input produces empty output.
- Functions that report on documents return `doc_id` and their computed columns. Those that filter or rewrite
  documents return the input columns. In both cases, additional input columns may have any name.
"""
