"""Operators that turn raw text, web pages and embeddings into training data for language models.

The rest of the library doesn't depend on this package. All operators follow the same conventions:

- Documents have the columns ``doc_id`` and ``text``, pages ``page_id``, ``url`` and ``html``, and embeddings
  ``vec_id``, ``embedding`` and ``label``. Extra columns never affect the result, regardless of their names.
- Texts are never truncated. Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Empty input produces an empty result with the same output schema.
- Intermediate tables are written to the shared ``spark.checkpoint.dir`` directory, so they survive executor loss.
"""
