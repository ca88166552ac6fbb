"""Preparation of text corpora for language models: deduplication, language
identification, personal data, tokenizing, mixing, archive audits and
nearest-neighbour search, as Spark jobs over ``documents``, ``pages`` and
``embeddings`` tables.  Nothing else in the library depends on this package."""
