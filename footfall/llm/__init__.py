"""Operators that clean, de-duplicate, filter and mix text for language-model training."""
