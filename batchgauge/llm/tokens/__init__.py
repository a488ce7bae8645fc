"""Byte-pair encoding (BPE) tokenizers, vectorized over Arrow batches."""
