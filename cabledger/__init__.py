"""Load, clean and analyze monthly files of metered cab trips on Spark."""

__version__ = "0.1.0"
