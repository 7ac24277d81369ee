"""Operators that clean and tokenise text for language-model training."""
