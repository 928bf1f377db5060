"""Column expressions: text cleaning, timestamp parsing, the sentiment lexicon and width limits."""
