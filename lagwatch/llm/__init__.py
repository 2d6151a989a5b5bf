"""Corpus preparation for language-model training: search, deduplication,
language and quality decisions, personal data and secrets, source mixing and
tokenisation.  Each module holds one operator over DataFrames; :mod:`.queries`
applies them to a folder of tables."""
