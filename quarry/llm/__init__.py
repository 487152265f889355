"""Preparing text for language-model training: tokens, duplicates, quality, licences and output files."""
