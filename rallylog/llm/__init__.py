"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame of *documents*, with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise:

- null text is treated as empty, and empty input produces empty output;
- every input row gets its own result, including duplicate rows and rows sharing a ``doc_id``;
- other columns pass through, but are overwritten if their name matches an output column;
- texts are never truncated, but each one must fit in a single task.

Operators that compare documents scan their input more than once, so it must be deterministic.
Materialize it first if it is expensive to compute.
"""
