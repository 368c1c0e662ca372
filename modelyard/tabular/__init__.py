"""Store sales: feature matrix, random train/validation split and regression model."""
