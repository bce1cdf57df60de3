"""Preparation of text and web corpora for language-model training, as Spark jobs."""
