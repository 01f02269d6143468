"""Preparing text corpora for language-model training: cleaning, deduplication,
mixing, packing, storage and search over tables of documents."""
