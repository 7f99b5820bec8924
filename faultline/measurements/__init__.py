"""Temperature and vibration analytics: levels, trends, outlier detection and missing-value imputation.

All jobs use the gold-layer precision of three decimal places, where NaN, infinite and overflowing values are null.
"""
