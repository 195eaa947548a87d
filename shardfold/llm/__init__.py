"""Text corpus preparation for language-model training: filtering, deduplication, archives and token files."""
