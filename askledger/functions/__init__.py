"""Column expressions: text keys, batch dates, rates, test outcomes and similarity scores."""
