"""cartsignal: purchase-prediction features from e-commerce behaviour logs, on Spark.

The package turns a raw event log (browses, cart changes, favourites, clicks and
orders) plus user, product and review tables into per-user, per-item and
per-pair features over a date window, and labels from the following window.
Every operator is a DataFrame transformation built from Spark built-ins.
"""

from cartsignal.config import DEFAULT, FeatureConfig, DateWindow

__all__ = ["DEFAULT", "FeatureConfig", "DateWindow"]
