"""Operators that turn raw crawled documents into training data for language models."""
