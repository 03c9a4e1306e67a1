"""Training-data preparation on Spark: cleaning, de-duplication, tokenising and packing of text corpora."""
