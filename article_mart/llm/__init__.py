"""Preparing text, chats, pages and vectors for the training of language models."""
