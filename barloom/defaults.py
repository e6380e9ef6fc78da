"""Default parameter values."""

from datetime import date

# Date range of a request or dataset; the end is exclusive.
START_DATE = date(2015, 1, 1)
END_DATE = date(2025, 11, 13)

# In rows: windows of a trading week, month and quarter; lags of a trading day, week and month.
WINDOWS = (5, 22, 63)
LAGS = (1, 5, 22)

TRADING_DAYS_PER_YEAR = 252

# Indicators that take effect on their observation date; all others take effect at month end.
POLICY_RATE = "policy_rate"
RATES = (POLICY_RATE,)

# Stress index thresholds for the low- and high-volatility market regimes.
LOW_VOLATILITY_THRESHOLD = 15
HIGH_VOLATILITY_THRESHOLD = 25

SIGNIFICANCE_LEVEL = 0.05
TRAIN_PERCENT = 80
