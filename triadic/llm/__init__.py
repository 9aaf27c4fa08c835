"""Preparing text corpora for language-model training.

Operators take a table of documents (``doc_id``, ``text`` and any further
columns) and return DataFrames; ``jobs`` applies each one to the tables of a
data folder.

Conventions shared by all operators:

* a null text is an empty text;
* rows without a ``doc_id`` count as one document that sorts after all others;
* further columns of the input, whatever their names, never reach an
  operator's own steps, and operators that return documents pass them through;
* words are runs of characters other than the ASCII white space U+0020 and
  U+0009 to U+000D;
* random choices are pure functions of a seed and the row.
"""
