"""Training, persistence and scoring of price forecasting models."""
