"""Operators that turn crawled text, pages and vectors into language-model training data."""
