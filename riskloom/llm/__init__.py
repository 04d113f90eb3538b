"""Training-data operators: deduplication, language, quality, toxicity, mixing and packing of text corpora."""
