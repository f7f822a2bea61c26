"""Jobs that prepare text corpora and embeddings for training language models."""
