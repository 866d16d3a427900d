"""Operators for preparing large text and vector corpora for language-model training."""
