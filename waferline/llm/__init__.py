"""Training-data preparation for language models: formatting, filtering, deduplication, scanning,
tokenising and packing of text tables."""
