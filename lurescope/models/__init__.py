"""Training and inference for the three models in the cascade."""
