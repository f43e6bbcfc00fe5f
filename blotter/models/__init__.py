"""Models trained on past incidents: outcome prediction, borough imputation, forecasts and zones."""
