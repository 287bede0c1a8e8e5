"""Column functions: text cleaning and analysis, relevance formulas, geometry."""
