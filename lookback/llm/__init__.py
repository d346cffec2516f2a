"""Preparing text for language-model training: cleaning, matching, formatting and sampling documents."""
