"""Preparation of text corpora for language models: fingerprints, licences, languages, near-duplicates,
personal data, quality, mixing, tokenisation and vector search, each as Spark jobs over whole tables."""
