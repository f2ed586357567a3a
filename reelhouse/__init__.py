"""reelhouse: a Spark-native film-catalogue warehouse.

Raw movie and credit feeds (text fields, JSON lists held as text, several
versions per record) are typed into bronze, reduced to current versions,
normalized into twenty keyed silver tables and summarized into gold views.
Every step is a DataFrame-to-DataFrame function, so Catalyst plans the
whole job and the work runs on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
