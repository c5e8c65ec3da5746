"""Average treatment effect estimators: stratification, matching, weighting and regression."""
