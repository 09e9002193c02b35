"""Text corpus preparation for LLM training. No other lurescope module depends on this package."""
