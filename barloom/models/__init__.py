"""Models for forecasting returns. Every model is fitted on earlier rows and scored on later ones."""
