"""Text corpus preprocessing for language model training.

``toxicity``         character n-gram toxicity classifier
``quality``          text statistics and robust outlier detection per language and source
``simhash``          near-duplicate document clustering
``substrings``       deduplication of long repeated substrings
``decontamination``  detection of passages that overlap a benchmark
``secrets``          credential scanning, with a ledger of scanned texts
``language_model``   text likelihood under a small attention model
``negatives``        hard negative mining from labelled embeddings, for contrastive training
``token_counts``     token counts for every prefix of a text, for truncation and token budgets
``alignment``        token alignment between two tokenizers
``packing``          packing of documents into fixed-length sequences
``token_files``      flat files of token ids for memory-mapping
``warc``             dictionary-compressed web archives
``queries``          each of the above with default settings, over a directory of input tables

Documents are rows with ``doc_id`` and ``text`` columns. Unless its docstring says otherwise, every operator handles
edge cases the same way:

- Null text is treated as empty. Each text is processed in full, so it must fit in a task's memory.
- Every row is a separate document, including duplicate rows and rows with a null or non-unique ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that add columns overwrite existing columns of the same name.

Nothing else in the library depends on this package.
"""
