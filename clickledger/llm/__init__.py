"""Operators that prepare text, pages, vectors and dialogues for training language models."""
