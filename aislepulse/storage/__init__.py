"""Output storage: the refined events table, keyed stores and day markers."""
