"""Column expressions: Unicode trimming, decimal commas, rates and ISO week labels."""
