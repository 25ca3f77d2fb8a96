"""Jobs that prepare text for language-model training: deduplication, filtering, scoring, mixing and formatting."""
