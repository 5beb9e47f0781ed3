"""Preparing text for language-model training: filtering, cleaning, mixing and packing."""
