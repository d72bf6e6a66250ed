"""Analyses over roster, value, ranking, pick and score tables: DataFrame in, DataFrame out."""
