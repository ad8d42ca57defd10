"""Column expressions: cleaning, money, dates, tax ids, URLs."""
