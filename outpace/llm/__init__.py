"""Operators that prepare web text, chat and archives for language-model training."""
