"""Analytics operators: DataFrame -> DataFrame functions that chain with ``df.transform``."""
