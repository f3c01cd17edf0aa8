"""Training-data operators: language, archives, page text, search, near-duplicates,
contamination, mixing, toxicity, sharding and token counts over whole corpora."""
