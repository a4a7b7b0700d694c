"""Text preprocessing for language-model training: cleaning, deduplication, filtering, scoring and tokenisation.

Nothing else in Airtime depends on this package. Its document operators take a DataFrame with a string ``text``
column and, if they compare documents, an integer ``doc_id`` column. All operators follow these rules:

* Each input row is returned exactly once, with its original columns plus the operator's output columns. Output
  columns overwrite input columns of the same name. Empty input produces empty output.
* Null text is treated as an empty string. Input text is never truncated.
* Rows with the same ``doc_id`` and text are treated as one document and get the same result. Rows with the same ID
  but different text are separate documents. Null IDs sort last.
"""
