"""Operators for preparing language-model training text: de-duplication, redaction, filtering, mixing and tokenisation."""
