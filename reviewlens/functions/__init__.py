"""Column-level building blocks: markup removal, tokenisers, negation, stemming, hashing."""
