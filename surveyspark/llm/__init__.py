"""Operations on text corpora for training data: filtering, deduplication, mixing, sharding."""
