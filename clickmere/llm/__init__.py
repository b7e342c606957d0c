"""Operators that turn crawled pages and raw documents into training data for language models.

==================== ==========================================================================
``warc``             writes WARC files and reads them by byte range
``html_text``        extracts the main text from HTML pages
``url_filters``      allows or blocks URLs using explicit and mined rules
``quality``          filters out documents that do not resemble prose in any known language
``language_id``      predicts the language of documents
``near_duplicates``  clusters near-duplicate documents by word shingle similarity
``decontamination``  detects benchmark items in documents, including edited copies
``packing``          packs tokenized documents into fixed-length sequences
``token_files``      writes flat token files and counts tokens per document
``chat``             formats conversations and marks the spans included in the training loss
==================== ==========================================================================

``queries`` applies them to a folder of tables. The rest of the library does not use this package.
"""
