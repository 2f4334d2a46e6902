"""Operations on text corpora for training data: cleaning, deduplication, mixing, search and packing."""
