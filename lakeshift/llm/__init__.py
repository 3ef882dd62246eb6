"""Training-data operators: filtering, deduplication, extraction, tokenization, packing and sharding of text corpora."""
