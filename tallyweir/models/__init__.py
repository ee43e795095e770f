"""Distributed text model inference: embedding, generation and classification."""
