"""Customer feature mart and reports for an online marketplace, built on Spark DataFrames.

From orders, buyers, items, payments and reviews the library builds one row per person and region
(activity, ratings, spend, cancellations, payment habits) and answers four questions from it:
order-count segments, top repeat customers, regional statistics and monthly first-order cohorts.
"""

from marketmart.config import DEFAULT_CONFIG, MartConfig

__all__ = ["DEFAULT_CONFIG", "MartConfig"]
