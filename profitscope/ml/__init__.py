"""Models fitted with Spark: return propensity, LTV calibration and RFM segments."""
