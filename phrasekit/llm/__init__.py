"""Operators for preparing language-model training data: archives, URL rules, near-duplicates, neighbours, toxicity,
sharding, secrets, packing and subword encoding."""
